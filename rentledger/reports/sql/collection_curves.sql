-- The share of each month's billing that was paid at each age.
SELECT mes, origem, meses, sum(valor)::DECIMAL(24, 2) AS emitido,
       coalesce(sum(valor) FILTER (data_pagamento <= last_day(mes + to_months(meses))), 0)
           ::DECIMAL(24, 2) AS recebido,
       recebido::DOUBLE / nullif(emitido, 0)::DOUBLE AS parcela
FROM (SELECT *, date_trunc('month', data_emissao)::DATE AS mes, unnest(range(13))::INT AS meses
      FROM conta_receber WHERE status <> 'cancelado')
WHERE mes + to_months(meses) <= DATE '2024-12-01'
GROUP BY mes, origem, meses
