-- Every property with the status that its sales and leases give it.
SELECT id_imovel, tipo, valor_venda, valor_aluguel,
       CASE WHEN EXISTS (FROM venda_imovel v WHERE v.id_imovel = i.id_imovel) THEN 'vendido'
            WHEN EXISTS (FROM contrato_locacao c
                         WHERE c.id_imovel = i.id_imovel AND c.status = 'cancelado') THEN 'disponivel'
            WHEN EXISTS (FROM contrato_locacao c
                         WHERE c.id_imovel = i.id_imovel
                           AND (c.status = 'ativo' OR year(c.data_inicio) = 2025)) THEN 'alugado'
            ELSE i.status END AS status,
       i.status AS status_anterior
FROM imovel i
