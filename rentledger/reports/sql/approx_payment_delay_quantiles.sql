-- Quantiles of the days from due date to payment.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar),
delays AS (
    SELECT origem_sistema, origem, year(data_emissao)::INT AS ano, count(*) AS titulos,
           list_sort(list((data_pagamento - data_vencimento)::INT)) AS days
    FROM titles WHERE data_pagamento IS NOT NULL AND status <> 'cancelado'
    GROUP BY ALL)
SELECT * EXCLUDE (days), days[(titulos * 50 + 99) // 100] AS p50,
       days[(titulos * 90 + 99) // 100] AS p90, days[(titulos * 99 + 99) // 100] AS p99
FROM delays
