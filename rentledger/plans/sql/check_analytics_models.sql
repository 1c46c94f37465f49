-- The outcome of the unique and not-null tests on each model's key.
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
models(modelo, coluna) AS (VALUES
    ('stg_conta_receber', 'id_titulo'), ('stg_conta_pagar', 'id_titulo'),
    ('stg_contrato_locacao', 'id_contrato'), ('stg_titulos_novos', 'id_titulo'),
    ('mart_dre_mensal', 'mes')),
model_keys(modelo, value) AS (
    SELECT 'stg_conta_receber', id_titulo::VARCHAR FROM conta_receber
    UNION ALL SELECT 'stg_conta_pagar', id_titulo FROM conta_pagar
    UNION ALL SELECT 'stg_contrato_locacao', id_contrato FROM contrato_locacao
    UNION ALL SELECT 'stg_titulos_novos', id_titulo FROM movimento_receber WHERE operacao = 'inclusao'
    UNION ALL SELECT 'mart_dre_mensal', mes FROM statement),
counted AS (SELECT modelo, value, count(*) AS n FROM model_keys GROUP BY ALL)
SELECT modelo, coluna, teste, coalesce(sum(n), 0)::BIGINT AS linhas,
       if(teste = 'unique', count(value) FILTER (n > 1),
          coalesce(sum(n) FILTER (value IS NULL), 0))::BIGINT AS falhas,
       falhas = 0 AS aprovado
FROM (SELECT *, unnest(['unique', 'not_null']) AS teste FROM models)
LEFT JOIN counted USING (modelo)
GROUP BY modelo, coluna, teste
