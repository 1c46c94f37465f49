-- Each valid outlay of the open year as a payable of its month.
WITH costs AS (
    SELECT DISTINCT d.*, id_conta
    FROM despesa_informada d JOIN plano_contas USING (codigo)
    WHERE tipo = 'despesa' AND fornecedor IS NOT NULL AND valor > 0
      AND (origem = 'despesa_fixa' AND dias_vencimento >= 0
           OR origem = 'despesa_variavel' AND data_despesa IS NOT NULL))
SELECT id_despesa, id_conta, origem, fornecedor,
       date_trunc('month', data_despesa)::DATE AS data_emissao,
       data_emissao + 15 AS data_vencimento, data_vencimento AS data_pagamento,
       valor, 'pago' AS status, false AS recorrente
FROM costs WHERE origem = 'despesa_variavel' AND year(data_despesa) = 2025
