-- The leases that accepted requests open.
WITH accepted AS (
    SELECT DISTINCT p.*, i.valor_aluguel, i.valor_venda
    FROM proposta p JOIN imovel i USING (id_imovel)
    WHERE p.id_cliente IN (SELECT id_pessoa FROM pessoa)
      AND p.id_consultor IN (SELECT id_pessoa FROM pessoa)
      AND p.data_negocio IS NOT NULL AND p.taxa BETWEEN 0 AND 1
      AND CASE p.negocio
          WHEN 'locacao' THEN i.status = 'disponivel' AND coalesce(p.data_fim > p.data_negocio, true)
          WHEN 'venda' THEN i.status IN ('disponivel', 'alugado') END),
opened AS (
    SELECT id_proposta,
           (SELECT coalesce(max(id_contrato), 0) FROM contrato_locacao)
               + row_number() OVER (ORDER BY id_proposta) AS id_contrato,
           id_cliente, id_imovel, id_consultor, data_negocio AS data_inicio,
           coalesce(data_fim, last_day(data_negocio + INTERVAL 11 MONTH)) AS data_fim,
           valor_aluguel, taxa AS taxa_administracao, 'ativo' AS status
    FROM accepted WHERE negocio = 'locacao')
SELECT * FROM opened
