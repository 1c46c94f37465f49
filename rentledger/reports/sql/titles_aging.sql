-- Open titles by days past due at each closed month end.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS series(day)),
titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar),
ends AS (SELECT last_day(mes) AS data_base FROM months)
SELECT data_base, origem_sistema,
       CASE WHEN data_base - data_vencimento <= 0 THEN 'a_vencer'
            WHEN data_base - data_vencimento <= 30 THEN '1_30'
            WHEN data_base - data_vencimento <= 60 THEN '31_60'
            WHEN data_base - data_vencimento <= 90 THEN '61_90'
            ELSE '91_mais' END AS faixa,
       count(*) AS titulos, sum(valor)::DECIMAL(24, 2) AS valor
FROM titles JOIN ends ON data_emissao <= data_base AND coalesce(data_pagamento > data_base, true)
WHERE status <> 'cancelado'
GROUP BY ALL
