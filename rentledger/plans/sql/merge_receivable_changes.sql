-- The receivables after each title's latest valid change.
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
winners AS (
    SELECT * FROM judged WHERE valid
    QUALIFY row_number() OVER (
        PARTITION BY id_titulo ORDER BY ocorrido_em DESC, id_movimento DESC) = 1),
merged AS (
    SELECT * FROM conta_receber ANTI JOIN winners USING (id_titulo)
    UNION ALL BY NAME
    SELECT * EXCLUDE (id_movimento, id_lote, operacao, ocorrido_em, recebido_em, valid)
    FROM winners WHERE operacao <> 'exclusao')
SELECT * FROM merged
