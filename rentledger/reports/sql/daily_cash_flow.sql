-- Money in, money out and the balance for every day.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar),
days AS (
    SELECT unnest(generate_series(min(data_pagamento), max(data_pagamento), INTERVAL 1 DAY))::DATE
               AS dia
    FROM titles),
flows AS (
    SELECT dia, coalesce(sum(valor) FILTER (origem_sistema = 'AR'), 0)::DECIMAL(24, 2) AS entradas,
           coalesce(sum(valor) FILTER (origem_sistema = 'AP'), 0)::DECIMAL(24, 2) AS saidas
    FROM days LEFT JOIN titles ON data_pagamento = dia
    GROUP BY dia)
SELECT *, (sum(entradas - saidas) OVER (ORDER BY dia))::DECIMAL(24, 2) AS saldo FROM flows
