-- Each month's statement at four levels of detail.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar),
statement AS (
    SELECT date_trunc('month', data_emissao)::DATE AS mes,
           coalesce(sum(signed) FILTER (tipo = 'receita'), 0)::DECIMAL(24, 2) AS receita,
           coalesce(-sum(signed) FILTER (tipo = 'despesa'), 0)::DECIMAL(24, 2) AS despesa,
           sum(signed)::DECIMAL(24, 2) AS resultado_liquido
    FROM titles JOIN plano_contas USING (id_conta)
    GROUP BY ALL),
lines AS (
    SELECT date_trunc('month', data_emissao)::DATE AS mes, nivel,
           if(nivel >= 1, p.tipo, '*') AS tipo, if(nivel >= 2, p.categoria, '*') AS categoria,
           if(nivel >= 3, p.codigo, '*') AS codigo,
           count(*) AS titulos, sum(signed)::DECIMAL(24, 2) AS valor
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS nivel FROM titles) JOIN plano_contas p USING (id_conta)
    GROUP BY ALL)
SELECT lines.*, valor::DOUBLE / nullif(receita, 0)::DOUBLE AS parcela_receita
FROM lines JOIN statement USING (mes)
