-- Accepted, refused and late changes by the day they were made.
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
SELECT ocorrido_em::DATE AS dia, count(*) FILTER (valid) AS aceitos,
       count(*) FILTER (NOT valid) AS rejeitados,
       count(*) FILTER (recebido_em > ocorrido_em + INTERVAL 24 HOUR) AS atrasados
FROM judged GROUP BY dia
