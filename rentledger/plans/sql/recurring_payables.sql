-- Each valid line of the fixed-cost schedule in each month of the open year.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS series(day)),
costs AS (
    SELECT DISTINCT d.*, id_conta
    FROM despesa_informada d JOIN plano_contas USING (codigo)
    WHERE tipo = 'despesa' AND fornecedor IS NOT NULL AND valor > 0
      AND (origem = 'despesa_fixa' AND dias_vencimento >= 0
           OR origem = 'despesa_variavel' AND data_despesa IS NOT NULL))
SELECT id_despesa, id_conta, origem, fornecedor, mes AS data_emissao,
       mes + dias_vencimento AS data_vencimento, data_vencimento AS data_pagamento,
       valor, 'pago' AS status, true AS recorrente
FROM costs JOIN months ON origem = 'despesa_fixa'
