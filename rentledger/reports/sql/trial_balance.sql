-- Every account's balances and movements in each closed month.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS series(day)),
titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar)
SELECT mes, codigo,
       coalesce(sum(signed) FILTER (data_emissao < mes), 0)::DECIMAL(24, 2) AS saldo_inicial,
       coalesce(sum(valor) FILTER (data_emissao >= mes AND origem_sistema = 'AR'), 0)::DECIMAL(24, 2)
           AS creditos,
       coalesce(sum(valor) FILTER (data_emissao >= mes AND origem_sistema = 'AP'), 0)::DECIMAL(24, 2)
           AS debitos,
       coalesce(sum(signed), 0)::DECIMAL(24, 2) AS saldo_final
FROM (SELECT *, unnest((SELECT list(mes) FROM months)) AS mes FROM plano_contas) p
LEFT JOIN titles t ON t.id_conta = p.id_conta AND data_emissao <= last_day(mes)
GROUP BY ALL
