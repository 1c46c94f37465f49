-- Values outside their vocabulary.
WITH found(tabela, id, coluna, valor) AS (
    SELECT 'pessoa', id_pessoa, 'tipo', tipo FROM pessoa
        WHERE tipo NOT IN ('cliente', 'consultor', 'gerente', 'socio')
    UNION SELECT 'imovel', id_imovel, 'tipo', tipo FROM imovel
        WHERE tipo NOT IN ('apartamento', 'casa', 'comercial')
    UNION SELECT 'imovel', id_imovel, 'status', status FROM imovel
        WHERE status NOT IN ('disponivel', 'alugado', 'vendido')
    UNION SELECT 'contrato_locacao', id_contrato, 'status', status FROM contrato_locacao
        WHERE status NOT IN ('ativo', 'cancelado', 'encerrado')
    UNION SELECT 'plano_contas', id_conta, 'tipo', tipo FROM plano_contas
        WHERE tipo NOT IN ('receita', 'despesa')
    UNION SELECT 'plano_contas', id_conta, 'categoria', categoria FROM plano_contas
        WHERE categoria NOT IN ('operacional', 'administrativa', 'financeira', 'tributaria')
    UNION SELECT 'conta_receber', id_titulo, 'origem', origem FROM conta_receber
        WHERE origem NOT IN ('aluguel', 'comissao_venda', 'despesa_fixa', 'despesa_variavel', 'imposto')
    UNION SELECT 'conta_receber', id_titulo, 'status', status FROM conta_receber
        WHERE status NOT IN ('aberto', 'pago', 'cancelado', 'vencido')
    UNION SELECT 'conta_pagar', id_titulo, 'origem', origem FROM conta_pagar
        WHERE origem NOT IN ('aluguel', 'comissao_venda', 'despesa_fixa', 'despesa_variavel', 'imposto')
    UNION SELECT 'conta_pagar', id_titulo, 'status', status FROM conta_pagar
        WHERE status NOT IN ('aberto', 'pago', 'cancelado', 'vencido')
    UNION SELECT 'movimento_receber', id_movimento, 'origem', origem FROM movimento_receber
        WHERE origem NOT IN ('aluguel', 'comissao_venda', 'despesa_fixa', 'despesa_variavel', 'imposto')
    UNION SELECT 'movimento_receber', id_movimento, 'status', status FROM movimento_receber
        WHERE status NOT IN ('aberto', 'pago', 'cancelado', 'vencido')
    UNION SELECT 'movimento_receber', id_movimento, 'operacao', operacao FROM movimento_receber
        WHERE operacao NOT IN ('inclusao', 'alteracao', 'exclusao')
    UNION SELECT 'proposta', id_proposta, 'negocio', negocio FROM proposta
        WHERE negocio NOT IN ('locacao', 'venda')
    UNION SELECT 'despesa_informada', id_despesa, 'origem', origem FROM despesa_informada
        WHERE origem NOT IN ('despesa_fixa', 'despesa_variavel'))
SELECT * FROM found
