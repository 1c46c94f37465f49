-- The income statement once the open year is posted onto the stored books.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS series(day)),
fees AS (
    SELECT 'aluguel' AS origem, id_contrato AS id_referencia, mes AS data_emissao,
           mes + 5 AS data_vencimento, id_conta,
           round(valor_aluguel::DECIMAL(24, 2) * taxa_administracao, 2)::DECIMAL(14, 2) AS valor,
           id_cliente AS id_pessoa, id_imovel, mes
    FROM contrato_locacao
    JOIN months ON data_inicio <= last_day(mes) AND data_fim >= mes
    JOIN plano_contas ON codigo = '3.1.01'
    WHERE status IN ('ativo', 'cancelado') AND valor > 0),
commissions AS (
    SELECT 'comissao_venda' AS origem, id_venda AS id_referencia,
           (data_venda + to_months(parcela - 1))::DATE AS data_emissao,
           data_emissao + 7 AS data_vencimento, id_conta,
           round(valor_venda::DECIMAL(24, 2) * percentual_comissao * 0.5, 2)::DECIMAL(14, 2) AS valor,
           id_consultor AS id_pessoa, id_imovel, date_trunc('month', data_venda)::DATE AS mes, parcela
    FROM (SELECT *, unnest([1, 2]) AS parcela FROM venda_imovel)
    JOIN plano_contas ON codigo = '3.1.02'
    WHERE year(data_venda) = 2025 AND valor > 0),
costs AS (
    SELECT DISTINCT d.*, id_conta
    FROM despesa_informada d JOIN plano_contas USING (codigo)
    WHERE tipo = 'despesa' AND fornecedor IS NOT NULL AND valor > 0
      AND (origem = 'despesa_fixa' AND dias_vencimento >= 0
           OR origem = 'despesa_variavel' AND data_despesa IS NOT NULL)),
receivables AS (
    SELECT id_conta, data_emissao, valor FROM fees
    UNION ALL SELECT id_conta, data_emissao, valor FROM commissions
    UNION ALL SELECT id_conta, data_emissao, valor FROM conta_receber),
taxes AS (
    SELECT date_trunc('month', data_emissao)::DATE AS mes, round(sum(valor) * 0.08, 2) AS tax
    FROM receivables JOIN plano_contas USING (id_conta)
    WHERE tipo = 'receita' AND year(data_emissao) = 2025
    GROUP BY ALL HAVING tax > 0),
titles AS (
    SELECT id_conta, data_emissao, valor AS signed FROM receivables
    UNION ALL SELECT id_conta, data_emissao, -valor FROM conta_pagar
    UNION ALL SELECT id_conta, mes, -tax FROM taxes JOIN plano_contas ON codigo = '4.9.01'
    UNION ALL SELECT id_conta, mes, -valor FROM costs
              JOIN months ON origem = 'despesa_fixa' OR mes = date_trunc('month', data_despesa))
SELECT date_trunc('month', data_emissao)::DATE AS mes,
       coalesce(sum(signed) FILTER (tipo = 'receita'), 0)::DECIMAL(24, 2) AS receita,
       coalesce(-sum(signed) FILTER (tipo = 'despesa'), 0)::DECIMAL(24, 2) AS despesa,
       sum(signed)::DECIMAL(24, 2) AS resultado_liquido
FROM titles JOIN plano_contas USING (id_conta)
GROUP BY ALL
