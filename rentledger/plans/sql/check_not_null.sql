-- Nulls in required columns.
WITH cells(tabela, id, coluna, missing) AS (
    SELECT 'pessoa', * FROM (
        UNPIVOT (SELECT id_pessoa AS id, COLUMNS(*) IS NULL
                 FROM pessoa) ON * EXCLUDE (id))
    UNION ALL SELECT 'imovel', * FROM (
        UNPIVOT (SELECT id_imovel AS id, COLUMNS(*) IS NULL
                 FROM imovel) ON * EXCLUDE (id))
    UNION ALL SELECT 'contrato_locacao', * FROM (
        UNPIVOT (SELECT id_contrato AS id, COLUMNS(*) IS NULL
                 FROM contrato_locacao) ON * EXCLUDE (id))
    UNION ALL SELECT 'renovacao_contrato', * FROM (
        UNPIVOT (SELECT id_renovacao AS id, COLUMNS(*) IS NULL
                 FROM renovacao_contrato) ON * EXCLUDE (id))
    UNION ALL SELECT 'venda_imovel', * FROM (
        UNPIVOT (SELECT id_venda AS id, COLUMNS(*) IS NULL
                 FROM venda_imovel) ON * EXCLUDE (id))
    UNION ALL SELECT 'plano_contas', * FROM (
        UNPIVOT (SELECT id_conta AS id, COLUMNS(*) IS NULL
                 FROM plano_contas) ON * EXCLUDE (id))
    UNION ALL SELECT 'conta_receber', * FROM (
        UNPIVOT (SELECT id_titulo AS id,
                        COLUMNS(* EXCLUDE (data_pagamento, id_referencia, id_pessoa, id_imovel)) IS NULL
                 FROM conta_receber) ON * EXCLUDE (id))
    UNION ALL SELECT 'conta_pagar', * FROM (
        UNPIVOT (SELECT id_titulo AS id, COLUMNS(* EXCLUDE (data_pagamento)) IS NULL
                 FROM conta_pagar) ON * EXCLUDE (id))
    UNION ALL SELECT 'proposta', * FROM (
        UNPIVOT (SELECT id_proposta AS id, COLUMNS(* EXCLUDE (data_fim, observacao)) IS NULL
                 FROM proposta) ON * EXCLUDE (id))
    UNION ALL SELECT 'aviso_cancelamento', * FROM (
        UNPIVOT (SELECT id_aviso AS id, COLUMNS(* EXCLUDE (motivo)) IS NULL
                 FROM aviso_cancelamento) ON * EXCLUDE (id))
    UNION ALL SELECT 'despesa_informada', * FROM (
        UNPIVOT (SELECT id_despesa AS id, COLUMNS(* EXCLUDE (data_despesa, dias_vencimento)) IS NULL
                 FROM despesa_informada) ON * EXCLUDE (id))
    UNION ALL SELECT 'despesa_informada', * FROM (
        UNPIVOT (SELECT id_despesa AS id, COLUMNS(['dias_vencimento']) IS NULL
                 FROM despesa_informada WHERE origem = 'despesa_fixa') ON * EXCLUDE (id))
    UNION ALL SELECT 'despesa_informada', * FROM (
        UNPIVOT (SELECT id_despesa AS id, COLUMNS(['data_despesa']) IS NULL
                 FROM despesa_informada WHERE origem = 'despesa_variavel') ON * EXCLUDE (id))
    UNION ALL SELECT 'movimento_receber', * FROM (
        UNPIVOT (SELECT id_movimento AS id, COLUMNS(['operacao', 'id_titulo']) IS NULL
                 FROM movimento_receber) ON * EXCLUDE (id))
    UNION ALL SELECT 'movimento_receber', * FROM (
        UNPIVOT (SELECT id_movimento AS id, COLUMNS(
                     ['id_conta', 'origem', 'data_emissao', 'data_vencimento', 'valor', 'status']) IS NULL
                 FROM movimento_receber WHERE operacao IS DISTINCT FROM 'exclusao') ON * EXCLUDE (id)))
SELECT DISTINCT tabela, id, coluna FROM cells WHERE missing
