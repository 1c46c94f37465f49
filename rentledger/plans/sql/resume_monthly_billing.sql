-- What each month of billing posts, and the ids it takes.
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
billed AS (
    SELECT mes, count(*) AS titulos, sum(valor)::DECIMAL(24, 2) AS valor,
           ((SELECT coalesce(max(id_titulo), 0) FROM conta_receber)
               + sum(count(*)) OVER (ORDER BY mes))::BIGINT AS ultimo_id
    FROM (FROM fees UNION ALL BY NAME FROM commissions)
    GROUP BY mes)
SELECT mes, titulos, valor, ultimo_id - titulos + 1 AS primeiro_id, ultimo_id FROM billed
