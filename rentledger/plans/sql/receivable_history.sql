-- Every version of every changed receivable.
WITH judged AS (
    SELECT DISTINCT *, coalesce(
        id_titulo IS NOT NULL AND (operacao = 'exclusao' OR (
            operacao IN ('inclusao', 'alteracao')
            AND id_conta IN (SELECT id_conta FROM plano_contas)
            AND origem IN ('aluguel', 'comissao_venda', 'despesa_fixa', 'despesa_variavel', 'imposto')
            AND status IN ('aberto', 'pago', 'cancelado', 'vencido')
            AND data_vencimento >= data_emissao AND valor > 0
            AND (id_pessoa IS NULL OR id_pessoa IN (SELECT id_pessoa FROM pessoa))
            AND (id_imovel IS NULL OR id_imovel IN (SELECT id_imovel FROM imovel)))),
        false) AS valid
    FROM movimento_receber),
versions AS (
    SELECT *, false AS excluido FROM judged WHERE valid AND operacao <> 'exclusao'
    UNION ALL BY NAME
    SELECT id_titulo, id_movimento, ocorrido_em, true AS excluido
    FROM judged WHERE valid AND operacao = 'exclusao'
    UNION ALL BY NAME
    SELECT *, false AS excluido FROM conta_receber
    WHERE id_titulo IN (SELECT id_titulo FROM judged WHERE valid))
SELECT id_titulo, (row_number() OVER in_order)::INT AS versao, id_movimento,
       ocorrido_em AS valido_de, lead(ocorrido_em) OVER in_order AS valido_ate, excluido,
       data_emissao, data_vencimento, data_pagamento, valor, status
FROM versions
WINDOW in_order AS (PARTITION BY id_titulo ORDER BY ocorrido_em NULLS FIRST, id_movimento)
