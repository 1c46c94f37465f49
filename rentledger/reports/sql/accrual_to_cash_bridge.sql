-- Each month's result and cash flow, with what stood open at its end.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar),
dated AS (
    SELECT *, date_trunc('month', data_emissao)::DATE AS issued,
           date_trunc('month', data_pagamento)::DATE AS paid
    FROM titles SEMI JOIN plano_contas USING (id_conta)),
months AS (SELECT issued AS mes FROM dated UNION SELECT paid FROM dated),
seen AS (
    SELECT *, valor * ((issued <= mes)::INT - coalesce(paid <= mes, false)::INT) AS outstanding
    FROM dated JOIN months ON mes >= least(issued, paid))
SELECT mes, coalesce(sum(signed) FILTER (issued = mes), 0)::DECIMAL(24, 2) AS resultado_liquido,
       coalesce(sum(outstanding) FILTER (origem_sistema = 'AR'), 0)::DECIMAL(24, 2) AS a_receber,
       coalesce(sum(outstanding) FILTER (origem_sistema = 'AP'), 0)::DECIMAL(24, 2) AS a_pagar,
       coalesce(sum(signed) FILTER (paid = mes), 0)::DECIMAL(24, 2) AS caixa_gerado
FROM seen GROUP BY mes
