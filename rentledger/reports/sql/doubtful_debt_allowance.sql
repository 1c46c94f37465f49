-- Open receivables at the last closed day by aging band, with the share that history says is lost.
WITH ends AS (
    SELECT last_day(day) AS data_base, last_day(day + INTERVAL 12 MONTH) AS year_later
    FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS series(day)),
bands AS (
    SELECT CASE WHEN data_base - data_vencimento <= 0 THEN 'a_vencer'
                WHEN data_base - data_vencimento <= 30 THEN '1_30'
                WHEN data_base - data_vencimento <= 60 THEN '31_60'
                WHEN data_base - data_vencimento <= 90 THEN '61_90'
                ELSE '91_mais' END AS faixa,
           count(*) FILTER (data_base = DATE '2024-12-31') AS titulos,
           sum(t.valor) FILTER (data_base = DATE '2024-12-31')::DECIMAL(24, 2) AS valor,
           sum(t.valor) FILTER (year_later <= DATE '2024-12-31') AS followed,
           sum(t.valor) FILTER (year_later <= DATE '2024-12-31'
                                AND coalesce(data_pagamento > year_later, true)) AS lost
    FROM conta_receber t
    JOIN ends ON data_emissao <= data_base AND coalesce(data_pagamento > data_base, true)
    WHERE status <> 'cancelado' AND t.valor > 0
    GROUP BY faixa)
SELECT faixa, titulos, valor,
       round(coalesce(lost, 0) / followed, 4)::DECIMAL(6, 4) AS taxa_perda,
       round(valor * taxa_perda, 2)::DECIMAL(24, 2) AS provisao
FROM bands WHERE titulos > 0
