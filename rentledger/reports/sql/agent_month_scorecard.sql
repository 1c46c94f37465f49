-- Every agent's business and rank in each month of the open year.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS series(day)),
grid AS (
    SELECT unnest((SELECT list(mes) FROM months)) AS mes, id_pessoa AS id_consultor
    FROM pessoa WHERE tipo = 'consultor'),
let AS (
    SELECT date_trunc('month', data_inicio)::DATE AS mes, id_consultor, count(*) AS leases
    FROM contrato_locacao GROUP BY ALL),
sold AS (
    SELECT date_trunc('month', data_venda)::DATE AS mes, id_consultor, count(*) AS sales,
           sum(valor_venda) AS prices,
           sum(2 * round(valor_venda::DECIMAL(24, 2) * percentual_comissao * 0.5, 2)) AS earned
    FROM venda_imovel GROUP BY ALL)
SELECT mes, id_consultor, coalesce(leases, 0) AS contratos, coalesce(sales, 0) AS vendas,
       coalesce(prices, 0)::DECIMAL(24, 2) AS valor_vendido,
       coalesce(earned, 0)::DECIMAL(24, 2) AS comissao,
       (rank() OVER (PARTITION BY mes ORDER BY comissao DESC))::INT AS posicao
FROM grid LEFT JOIN let USING (mes, id_consultor) LEFT JOIN sold USING (mes, id_consultor)
