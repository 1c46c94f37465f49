-- The ledger summarised by month, side and account.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar)
SELECT date_trunc('month', data_emissao)::DATE AS mes, origem_sistema, codigo, descricao,
       count(*) AS titulos, count(*) - count(data_pagamento) AS sem_baixa,
       sum(signed)::DECIMAL(24, 2) AS valor
FROM titles JOIN plano_contas USING (id_conta)
GROUP BY ALL
