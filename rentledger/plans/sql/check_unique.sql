-- Key values that occur more than once.
WITH held(tabela, coluna, valor) AS (
    SELECT 'pessoa', 'id_pessoa', id_pessoa::VARCHAR FROM pessoa
    UNION ALL SELECT 'imovel', 'id_imovel', id_imovel::VARCHAR FROM imovel
    UNION ALL SELECT 'contrato_locacao', 'id_contrato', id_contrato::VARCHAR FROM contrato_locacao
    UNION ALL SELECT 'renovacao_contrato', 'id_renovacao', id_renovacao::VARCHAR FROM renovacao_contrato
    UNION ALL SELECT 'venda_imovel', 'id_venda', id_venda::VARCHAR FROM venda_imovel
    UNION ALL SELECT 'plano_contas', 'id_conta', id_conta::VARCHAR FROM plano_contas
    UNION ALL SELECT 'conta_receber', 'id_titulo', id_titulo::VARCHAR FROM conta_receber
    UNION ALL SELECT 'conta_pagar', 'id_titulo', id_titulo::VARCHAR FROM conta_pagar
    UNION ALL SELECT 'proposta', 'id_proposta', id_proposta::VARCHAR FROM proposta
    UNION ALL SELECT 'aviso_cancelamento', 'id_aviso', id_aviso::VARCHAR FROM aviso_cancelamento
    UNION ALL SELECT 'despesa_informada', 'id_despesa', id_despesa::VARCHAR FROM despesa_informada
    UNION ALL SELECT 'movimento_receber', 'id_movimento', id_movimento::VARCHAR FROM movimento_receber
    UNION ALL SELECT 'plano_contas', 'codigo', codigo::VARCHAR FROM plano_contas
    UNION ALL SELECT 'conta_receber_ampliada', 'id_titulo', id_titulo::VARCHAR FROM conta_receber
    UNION ALL SELECT 'conta_receber_ampliada', 'id_titulo', id_titulo::VARCHAR
              FROM (SELECT DISTINCT * FROM movimento_receber) WHERE operacao = 'inclusao')
SELECT *, count(*) AS linhas FROM held WHERE valor IS NOT NULL GROUP BY ALL HAVING linhas > 1
