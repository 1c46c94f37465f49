-- Leases and sales that repeat an earlier one's client, property, date and amount.
WITH deals(negocio, id, id_cliente, id_imovel, data_negocio, valor) AS (
    SELECT 'locacao', id_contrato, id_cliente, id_imovel, data_inicio, valor_aluguel
    FROM contrato_locacao
    UNION ALL
    SELECT 'venda', id_venda, id_cliente, id_imovel, data_venda, valor_venda FROM venda_imovel)
SELECT *, min(id) OVER (PARTITION BY negocio, id_cliente, id_imovel, data_negocio, valor)
              AS id_original
FROM deals QUALIFY id > id_original
