-- Amounts that are not positive and rates outside 0 to 1.
WITH found(tabela, id, coluna, valor) AS (
    SELECT 'imovel', id_imovel, 'valor_venda', valor_venda
        FROM imovel WHERE valor_venda <= 0
    UNION SELECT 'imovel', id_imovel, 'valor_aluguel', valor_aluguel
        FROM imovel WHERE valor_aluguel <= 0
    UNION SELECT 'contrato_locacao', id_contrato, 'valor_aluguel', valor_aluguel
        FROM contrato_locacao WHERE valor_aluguel <= 0
    UNION SELECT 'venda_imovel', id_venda, 'valor_venda', valor_venda
        FROM venda_imovel WHERE valor_venda <= 0
    UNION SELECT 'conta_receber', id_titulo, 'valor', valor
        FROM conta_receber WHERE valor <= 0
    UNION SELECT 'conta_pagar', id_titulo, 'valor', valor
        FROM conta_pagar WHERE valor <= 0
    UNION SELECT 'despesa_informada', id_despesa, 'valor', valor
        FROM despesa_informada WHERE valor <= 0
    UNION SELECT 'movimento_receber', id_movimento, 'valor', valor
        FROM movimento_receber WHERE valor <= 0
    UNION SELECT 'contrato_locacao', id_contrato, 'taxa_administracao', taxa_administracao
        FROM contrato_locacao WHERE taxa_administracao NOT BETWEEN 0 AND 1
    UNION SELECT 'venda_imovel', id_venda, 'percentual_comissao', percentual_comissao
        FROM venda_imovel WHERE percentual_comissao NOT BETWEEN 0 AND 1
    UNION SELECT 'proposta', id_proposta, 'taxa', taxa
        FROM proposta WHERE taxa NOT BETWEEN 0 AND 1)
SELECT * REPLACE (valor::DECIMAL(16, 4) AS valor) FROM found
