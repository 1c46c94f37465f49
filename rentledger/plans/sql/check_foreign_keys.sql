-- References to rows that do not exist.
WITH found(tabela, id, coluna, valor) AS (
    SELECT 'contrato_locacao', id_contrato, 'id_cliente', c.id_cliente::VARCHAR
        FROM contrato_locacao c ANTI JOIN pessoa p ON p.id_pessoa = c.id_cliente
    UNION SELECT 'contrato_locacao', id_contrato, 'id_imovel', c.id_imovel::VARCHAR
        FROM contrato_locacao c ANTI JOIN imovel p ON p.id_imovel = c.id_imovel
    UNION SELECT 'contrato_locacao', id_contrato, 'id_consultor', c.id_consultor::VARCHAR
        FROM contrato_locacao c ANTI JOIN pessoa p ON p.id_pessoa = c.id_consultor
    UNION SELECT 'venda_imovel', id_venda, 'id_cliente', c.id_cliente::VARCHAR
        FROM venda_imovel c ANTI JOIN pessoa p ON p.id_pessoa = c.id_cliente
    UNION SELECT 'venda_imovel', id_venda, 'id_imovel', c.id_imovel::VARCHAR
        FROM venda_imovel c ANTI JOIN imovel p ON p.id_imovel = c.id_imovel
    UNION SELECT 'venda_imovel', id_venda, 'id_consultor', c.id_consultor::VARCHAR
        FROM venda_imovel c ANTI JOIN pessoa p ON p.id_pessoa = c.id_consultor
    UNION SELECT 'proposta', id_proposta, 'id_cliente', c.id_cliente::VARCHAR
        FROM proposta c ANTI JOIN pessoa p ON p.id_pessoa = c.id_cliente
    UNION SELECT 'proposta', id_proposta, 'id_imovel', c.id_imovel::VARCHAR
        FROM proposta c ANTI JOIN imovel p ON p.id_imovel = c.id_imovel
    UNION SELECT 'proposta', id_proposta, 'id_consultor', c.id_consultor::VARCHAR
        FROM proposta c ANTI JOIN pessoa p ON p.id_pessoa = c.id_consultor
    UNION SELECT 'renovacao_contrato', id_renovacao, 'id_contrato', c.id_contrato::VARCHAR
        FROM renovacao_contrato c ANTI JOIN contrato_locacao p ON p.id_contrato = c.id_contrato
    UNION SELECT 'aviso_cancelamento', id_aviso, 'id_contrato', c.id_contrato::VARCHAR
        FROM aviso_cancelamento c ANTI JOIN contrato_locacao p ON p.id_contrato = c.id_contrato
    UNION SELECT 'conta_receber', id_titulo, 'id_conta', c.id_conta::VARCHAR
        FROM conta_receber c ANTI JOIN plano_contas p ON p.id_conta = c.id_conta
    UNION SELECT 'conta_receber', id_titulo, 'id_pessoa', c.id_pessoa::VARCHAR
        FROM conta_receber c ANTI JOIN pessoa p ON p.id_pessoa = c.id_pessoa
    UNION SELECT 'conta_receber', id_titulo, 'id_imovel', c.id_imovel::VARCHAR
        FROM conta_receber c ANTI JOIN imovel p ON p.id_imovel = c.id_imovel
    UNION SELECT 'movimento_receber', id_movimento, 'id_conta', c.id_conta::VARCHAR
        FROM movimento_receber c ANTI JOIN plano_contas p ON p.id_conta = c.id_conta
    UNION SELECT 'movimento_receber', id_movimento, 'id_pessoa', c.id_pessoa::VARCHAR
        FROM movimento_receber c ANTI JOIN pessoa p ON p.id_pessoa = c.id_pessoa
    UNION SELECT 'movimento_receber', id_movimento, 'id_imovel', c.id_imovel::VARCHAR
        FROM movimento_receber c ANTI JOIN imovel p ON p.id_imovel = c.id_imovel
    UNION SELECT 'conta_pagar', id_titulo, 'id_conta', c.id_conta::VARCHAR
        FROM conta_pagar c ANTI JOIN plano_contas p ON p.id_conta = c.id_conta
    UNION SELECT 'despesa_informada', id_despesa, 'codigo', c.codigo::VARCHAR
        FROM despesa_informada c ANTI JOIN plano_contas p ON p.codigo = c.codigo)
SELECT * FROM found WHERE valor IS NOT NULL
