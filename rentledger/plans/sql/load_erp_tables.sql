-- Rows, bad rows and money per ERP table; nothing is published if any row is bad.
WITH judged(tabela, money, ok) AS (
    SELECT 'pessoa', 0,
           count(id_pessoa) OVER (PARTITION BY id_pessoa) = 1
           AND nome IS NOT NULL AND criado_em IS NOT NULL
           AND tipo IN ('cliente', 'consultor', 'gerente', 'socio')
    FROM pessoa
    UNION ALL
    SELECT 'imovel', coalesce(valor_venda, 0) + coalesce(valor_aluguel, 0),
           count(id_imovel) OVER (PARTITION BY id_imovel) = 1
           AND valor_venda > 0 AND valor_aluguel > 0 AND criado_em IS NOT NULL
           AND tipo IN ('apartamento', 'casa', 'comercial')
           AND status IN ('disponivel', 'alugado', 'vendido')
    FROM imovel
    UNION ALL
    SELECT 'contrato_locacao', valor_aluguel,
           count(id_contrato) OVER (PARTITION BY id_contrato) = 1
           AND id_cliente IN (SELECT id_pessoa FROM pessoa)
           AND id_consultor IN (SELECT id_pessoa FROM pessoa)
           AND id_imovel IN (SELECT id_imovel FROM imovel)
           AND data_fim > data_inicio AND valor_aluguel > 0 AND taxa_administracao BETWEEN 0 AND 1
           AND status IN ('ativo', 'cancelado', 'encerrado') AND criado_em IS NOT NULL
    FROM contrato_locacao
    UNION ALL
    SELECT 'renovacao_contrato', 0,
           count(id_renovacao) OVER (PARTITION BY id_renovacao) = 1
           AND id_contrato IN (SELECT id_contrato FROM contrato_locacao)
           AND nova_data_fim > data_renovacao AND criado_em IS NOT NULL
    FROM renovacao_contrato
    UNION ALL
    SELECT 'venda_imovel', valor_venda,
           count(id_venda) OVER (PARTITION BY id_venda) = 1
           AND id_cliente IN (SELECT id_pessoa FROM pessoa)
           AND id_consultor IN (SELECT id_pessoa FROM pessoa)
           AND id_imovel IN (SELECT id_imovel FROM imovel)
           AND valor_venda > 0 AND percentual_comissao BETWEEN 0 AND 1
           AND data_venda IS NOT NULL AND criado_em IS NOT NULL
    FROM venda_imovel
    UNION ALL
    SELECT 'plano_contas', 0,
           count(id_conta) OVER (PARTITION BY id_conta) = 1
           AND count(codigo) OVER (PARTITION BY codigo) = 1
           AND descricao IS NOT NULL AND tipo IN ('receita', 'despesa')
           AND categoria IN ('operacional', 'administrativa', 'financeira', 'tributaria')
    FROM plano_contas
    UNION ALL
    SELECT 'conta_receber', valor,
           count(id_titulo) OVER (PARTITION BY id_titulo) = 1
           AND id_conta IN (SELECT id_conta FROM plano_contas)
           AND origem IN ('aluguel', 'comissao_venda', 'despesa_fixa', 'despesa_variavel', 'imposto')
           AND status IN ('aberto', 'pago', 'cancelado', 'vencido')
           AND data_vencimento >= data_emissao AND valor > 0
           AND (id_pessoa IS NULL OR id_pessoa IN (SELECT id_pessoa FROM pessoa))
           AND (id_imovel IS NULL OR id_imovel IN (SELECT id_imovel FROM imovel))
    FROM conta_receber
    UNION ALL
    SELECT 'conta_pagar', valor,
           count(id_titulo) OVER (PARTITION BY id_titulo) = 1
           AND id_conta IN (SELECT id_conta FROM plano_contas)
           AND origem IN ('aluguel', 'comissao_venda', 'despesa_fixa', 'despesa_variavel', 'imposto')
           AND status IN ('aberto', 'pago', 'cancelado', 'vencido')
           AND data_vencimento >= data_emissao AND valor > 0
           AND fornecedor IS NOT NULL AND recorrente IS NOT NULL
    FROM conta_pagar),
totals AS (
    SELECT tabela, count(judged.tabela) AS linhas,
           count(judged.tabela) FILTER (ok IS NOT TRUE) AS linhas_invalidas,
           coalesce(sum(money), 0)::DECIMAL(24, 2) AS soma
    FROM unnest(['pessoa', 'imovel', 'contrato_locacao', 'renovacao_contrato', 'venda_imovel',
                 'plano_contas', 'conta_receber', 'conta_pagar']) AS names(tabela)
    LEFT JOIN judged USING (tabela)
    GROUP BY ALL)
SELECT *, if(sum(linhas_invalidas) OVER () = 0, linhas, 0) AS linhas_publicadas FROM totals
