-- The columns, rows and money total of each of the warehouse's fourteen relations.
WITH ledger AS (
    SELECT data_emissao, valor FROM conta_receber JOIN plano_contas USING (id_conta)
    UNION ALL
    SELECT data_emissao, -valor FROM conta_pagar JOIN plano_contas USING (id_conta)),
raw(relacao, colunas, linhas, soma) AS (
    SELECT 'pessoa', 4, count(*), 0 FROM pessoa
    UNION ALL SELECT 'imovel', 6, count(*), sum(valor_venda + valor_aluguel) FROM imovel
    UNION ALL SELECT 'contrato_locacao', 10, count(*), sum(valor_aluguel) FROM contrato_locacao
    UNION ALL SELECT 'renovacao_contrato', 5, count(*), 0 FROM renovacao_contrato
    UNION ALL SELECT 'venda_imovel', 8, count(*), sum(valor_venda) FROM venda_imovel
    UNION ALL SELECT 'plano_contas', 5, count(*), 0 FROM plano_contas
    UNION ALL SELECT 'conta_receber', 11, count(*), sum(valor) FROM conta_receber
    UNION ALL SELECT 'conta_pagar', 10, count(*), sum(valor) FROM conta_pagar
    UNION ALL SELECT 'fato_financeiro', 11, count(*), sum(valor) FROM ledger
    UNION ALL SELECT 'dre_mensal', 4, count(DISTINCT date_trunc('month', data_emissao)), sum(valor) FROM ledger),
layers AS (
    SELECT 'erp' AS esquema, * FROM raw
    UNION ALL
    SELECT 'analytics', * REPLACE (if(relacao = 'dre_mensal', 'mart_', 'stg_') || relacao AS relacao) FROM raw
    WHERE raw.relacao IN ('conta_receber', 'conta_pagar', 'contrato_locacao', 'dre_mensal'))
SELECT * REPLACE (coalesce(soma, 0)::DECIMAL(24, 2) AS soma) FROM layers
