-- Pairs of dates in the wrong order.
WITH found(tabela, id, inicio, fim) AS (
    SELECT 'contrato_locacao', id_contrato, data_inicio, data_fim
        FROM contrato_locacao WHERE data_fim <= data_inicio
    UNION SELECT 'renovacao_contrato', id_renovacao, data_renovacao, nova_data_fim
        FROM renovacao_contrato WHERE nova_data_fim <= data_renovacao
    UNION SELECT 'proposta', id_proposta, data_negocio, data_fim
        FROM proposta WHERE data_fim <= data_negocio
    UNION SELECT 'conta_receber', id_titulo, data_emissao, data_vencimento
        FROM conta_receber WHERE data_vencimento < data_emissao
    UNION SELECT 'conta_pagar', id_titulo, data_emissao, data_vencimento
        FROM conta_pagar WHERE data_vencimento < data_emissao
    UNION SELECT 'movimento_receber', id_movimento, data_emissao, data_vencimento
        FROM movimento_receber WHERE data_vencimento < data_emissao
    UNION SELECT 'aviso_cancelamento', id_aviso, data_inicio, data_cancelamento
        FROM aviso_cancelamento JOIN contrato_locacao USING (id_contrato)
        WHERE data_cancelamento <= data_inicio)
SELECT * FROM found
