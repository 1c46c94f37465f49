-- Each month's tax on its issued revenue, as a payable.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS series(day)),
revenue AS (
    SELECT mes, coalesce((
               SELECT sum(valor) FROM conta_receber JOIN plano_contas USING (id_conta)
               WHERE tipo = 'receita' AND date_trunc('month', data_emissao) = mes),
           0)::DECIMAL(24, 2) AS base
    FROM months)
SELECT id_conta, 'imposto' AS origem, 'Impostos' AS fornecedor, mes AS data_emissao,
       mes + 20 AS data_vencimento, data_vencimento AS data_pagamento,
       round(base * 0.08, 2)::DECIMAL(14, 2) AS valor, 'pago' AS status, false AS recorrente, base
FROM revenue JOIN plano_contas ON codigo = '4.9.01'
WHERE valor > 0
