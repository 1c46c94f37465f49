-- The verdict on each batch of changes.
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
    FROM movimento_receber)
SELECT id_lote, count(*) AS movimentos, count(*) FILTER (NOT valid) AS invalidos,
       min(id_movimento) FILTER (NOT valid) AS primeiro_invalido,
       if(invalidos = 0, movimentos, 0) AS publicados
FROM judged GROUP BY id_lote
