-- The sales that accepted deals close.
WITH accepted AS (
    SELECT DISTINCT p.*, i.valor_aluguel, i.valor_venda
    FROM proposta p JOIN imovel i USING (id_imovel)
    WHERE p.id_cliente IN (SELECT id_pessoa FROM pessoa)
      AND p.id_consultor IN (SELECT id_pessoa FROM pessoa)
      AND p.data_negocio IS NOT NULL AND p.taxa BETWEEN 0 AND 1
      AND CASE p.negocio
          WHEN 'locacao' THEN i.status = 'disponivel' AND coalesce(p.data_fim > p.data_negocio, true)
          WHEN 'venda' THEN i.status IN ('disponivel', 'alugado') END),
sold AS (
    SELECT id_proposta,
           (SELECT coalesce(max(id_venda), 0) FROM venda_imovel)
               + row_number() OVER (ORDER BY id_proposta) AS id_venda,
           id_imovel, id_cliente, id_consultor, data_negocio AS data_venda, valor_venda,
           taxa AS percentual_comissao
    FROM accepted WHERE negocio = 'venda')
SELECT * FROM sold
