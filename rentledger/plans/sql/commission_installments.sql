-- Both halves of the commission on each sale of the open year.
WITH commissions AS (
    SELECT 'comissao_venda' AS origem, id_venda AS id_referencia,
           (data_venda + to_months(parcela - 1))::DATE AS data_emissao,
           data_emissao + 7 AS data_vencimento, id_conta,
           round(valor_venda::DECIMAL(24, 2) * percentual_comissao * 0.5, 2)::DECIMAL(14, 2) AS valor,
           id_consultor AS id_pessoa, id_imovel, date_trunc('month', data_venda)::DATE AS mes, parcela
    FROM (SELECT *, unnest([1, 2]) AS parcela FROM venda_imovel)
    JOIN plano_contas ON codigo = '3.1.02'
    WHERE year(data_venda) = 2025 AND valor > 0)
SELECT parcela, id_conta, origem, id_referencia, data_emissao, data_vencimento,
       data_emissao + 12 AS data_pagamento, valor, 'pago' AS status, id_pessoa, id_imovel
FROM commissions
