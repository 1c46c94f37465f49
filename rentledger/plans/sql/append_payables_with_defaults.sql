-- The payables after the valid outlays are entered as unpaid bills.
WITH costs AS (
    SELECT DISTINCT d.*, id_conta
    FROM despesa_informada d JOIN plano_contas USING (codigo)
    WHERE tipo = 'despesa' AND fornecedor IS NOT NULL AND valor > 0
      AND (origem = 'despesa_fixa' AND dias_vencimento >= 0
           OR origem = 'despesa_variavel' AND data_despesa IS NOT NULL))
SELECT * FROM conta_pagar
UNION ALL
SELECT (SELECT coalesce(max(id_titulo), 0) FROM conta_pagar) + row_number() OVER (ORDER BY id_despesa),
       id_conta, origem, fornecedor, data_despesa, data_despesa + 15, NULL, valor, 'aberto', false
FROM costs WHERE origem = 'despesa_variavel'
