-- Each month's new leases at every later month end.
WITH renewed AS (
    SELECT * REPLACE (coalesce(
        (SELECT max(nova_data_fim) FROM renovacao_contrato r WHERE r.id_contrato = c.id_contrato),
        data_fim) AS data_fim)
    FROM contrato_locacao c),
aged AS (
    SELECT *, date_trunc('month', data_inicio)::DATE AS coorte,
           (SELECT min(data_renovacao) FROM renovacao_contrato r
            WHERE r.id_contrato = renewed.id_contrato) AS first_renewal,
           unnest(generate_series(0, datediff('month', data_inicio, DATE '2025-12-01')))::INT AS meses
    FROM renewed)
SELECT coorte, meses, count(*) AS contratos, count(*) FILTER (data_fim >= day) AS vigentes,
       count(*) FILTER (first_renewal <= day) AS renovados,
       count(*) FILTER (status = 'cancelado' AND data_fim < day) AS cancelados,
       vigentes / contratos AS retencao
FROM (SELECT *, last_day(coorte + to_months(meses)) AS day FROM aged)
GROUP BY coorte, meses
