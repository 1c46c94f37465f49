-- The fifty most recent ledger entries.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar)
SELECT (row_number() OVER (ORDER BY data_emissao DESC, origem_sistema, id_titulo DESC))::INT AS posicao,
       origem_sistema, id_titulo, data_emissao AS data_lancamento, data_pagamento AS data_baixa,
       signed AS valor, codigo, descricao, origem AS origem_negocio
FROM titles JOIN plano_contas USING (id_conta)
QUALIFY posicao <= 50
