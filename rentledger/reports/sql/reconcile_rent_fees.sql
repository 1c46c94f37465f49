-- Months in which the posted rent fees are not what the lease calls for.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS series(day)),
due AS (
    SELECT id_contrato, mes,
           round(valor_aluguel::DECIMAL(24, 2) * taxa_administracao, 2)::DECIMAL(14, 2) AS esperado
    FROM contrato_locacao JOIN months ON data_inicio <= last_day(mes) AND data_fim >= mes
    WHERE esperado > 0),
posted AS (
    SELECT id_referencia AS id_contrato, date_trunc('month', data_emissao)::DATE AS mes,
           count(*) AS titulos, sum(valor) AS lancado
    FROM conta_receber JOIN plano_contas USING (id_conta)
    WHERE codigo = '3.1.01' AND id_referencia IS NOT NULL AND year(data_emissao) BETWEEN 2021 AND 2024
    GROUP BY ALL),
compared AS (
    SELECT id_contrato, mes, coalesce(esperado, 0) AS esperado, coalesce(titulos, 0) AS titulos,
           coalesce(lancado, 0)::DECIMAL(24, 2) AS lancado
    FROM due FULL JOIN posted USING (id_contrato, mes))
SELECT *, CASE WHEN esperado = 0 THEN 'indevido'
               WHEN titulos = 0 THEN 'faltante'
               WHEN titulos > 1 THEN 'duplicado'
               WHEN lancado <> esperado THEN 'divergente' END AS problema
FROM compared WHERE problema IS NOT NULL
