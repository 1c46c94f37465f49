-- Expenses by month.
WITH titles AS (
    SELECT id_conta, data_emissao, valor AS signed FROM conta_receber
    UNION ALL
    SELECT id_conta, data_emissao, -valor FROM conta_pagar)
SELECT date_trunc('month', data_emissao)::DATE AS mes,
       coalesce(-sum(signed) FILTER (tipo = 'despesa'), 0)::DECIMAL(24, 2) AS despesa
FROM titles JOIN plano_contas USING (id_conta)
GROUP BY ALL
