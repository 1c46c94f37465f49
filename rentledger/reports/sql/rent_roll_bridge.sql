-- Live leases, rent and fees by month, with the fees gained and lost.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS series(day)),
renewed AS (
    SELECT * REPLACE (coalesce(
        (SELECT max(nova_data_fim) FROM renovacao_contrato r WHERE r.id_contrato = c.id_contrato),
        data_fim) AS data_fim)
    FROM contrato_locacao c),
states AS (
    SELECT mes, valor_aluguel,
           round(valor_aluguel::DECIMAL(24, 2) * taxa_administracao, 2)::DECIMAL(14, 2) AS fee,
           mes BETWEEN date_trunc('month', data_inicio) AND data_fim AS live,
           mes - INTERVAL 1 MONTH BETWEEN date_trunc('month', data_inicio) AND data_fim AS was_live
    FROM months LEFT JOIN renewed ON data_inicio <= last_day(mes))
SELECT mes, count(*) FILTER (live) AS contratos,
       coalesce(sum(valor_aluguel) FILTER (live), 0)::DECIMAL(24, 2) AS aluguel,
       coalesce(sum(fee) FILTER (live), 0)::DECIMAL(24, 2) AS taxas,
       coalesce(sum(fee) FILTER (live AND NOT was_live), 0)::DECIMAL(24, 2) AS taxas_novas,
       coalesce(sum(fee) FILTER (was_live AND NOT live), 0)::DECIMAL(24, 2) AS taxas_perdidas
FROM states GROUP BY mes
