-- Receivables that disagree with the lease or sale they point to.
SELECT id_titulo, origem, id_referencia, valor,
       CASE WHEN id_referencia IS NULL THEN 'sem_referencia'
            WHEN coalesce(id_contrato, id_venda) IS NULL THEN 'inexistente'
            WHEN t.id_imovel <> coalesce(c.id_imovel, v.id_imovel) THEN 'imovel_divergente'
            WHEN t.id_pessoa <> coalesce(c.id_cliente, v.id_consultor) THEN 'pessoa_divergente'
       END AS problema
FROM conta_receber t
LEFT JOIN contrato_locacao c ON id_contrato = if(origem = 'aluguel', id_referencia, NULL)
LEFT JOIN venda_imovel v ON id_venda = if(origem = 'comissao_venda', id_referencia, NULL)
WHERE origem IN ('aluguel', 'comissao_venda') AND problema IS NOT NULL
