-- Control totals of the staging models and the mart.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar),
statement AS (
    SELECT date_trunc('month', data_emissao)::DATE AS mes,
           coalesce(sum(signed) FILTER (tipo = 'receita'), 0)::DECIMAL(24, 2) AS receita,
           coalesce(-sum(signed) FILTER (tipo = 'despesa'), 0)::DECIMAL(24, 2) AS despesa,
           sum(signed)::DECIMAL(24, 2) AS resultado_liquido
    FROM titles JOIN plano_contas USING (id_conta)
    GROUP BY ALL),
amounts(modelo, day, amount) AS (
    SELECT 'stg_conta_receber', data_emissao, valor FROM conta_receber
    UNION ALL SELECT 'stg_conta_pagar', data_emissao, valor FROM conta_pagar
    UNION ALL SELECT 'stg_contrato_locacao', data_inicio, valor_aluguel FROM contrato_locacao
    UNION ALL SELECT 'mart_dre_mensal', mes, resultado_liquido FROM statement)
SELECT modelo, date_trunc('month', day)::DATE AS mes, count(*) AS linhas,
       sum(amount)::DECIMAL(24, 2) AS soma
FROM amounts GROUP BY ALL
