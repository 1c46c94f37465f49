-- The signed ledger.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar)
SELECT data_emissao AS data_lancamento, data_pagamento AS data_baixa, signed AS valor,
       tipo, categoria, codigo, descricao, origem_sistema, origem AS origem_negocio,
       id_pessoa, id_imovel
FROM titles JOIN plano_contas USING (id_conta)
