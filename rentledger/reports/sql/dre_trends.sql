-- Year-to-date and trailing results, margin and revenue growth.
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
    GROUP BY ALL)
SELECT s.mes, s.receita, s.resultado_liquido,
       sum(e.resultado_liquido) FILTER (year(e.mes) = year(s.mes))::DECIMAL(24, 2) AS resultado_ano,
       sum(e.resultado_liquido) FILTER (e.mes > s.mes - INTERVAL 1 YEAR)::DECIMAL(24, 2)
           AS resultado_12m,
       s.resultado_liquido::DOUBLE / nullif(s.receita, 0)::DOUBLE AS margem,
       s.receita::DOUBLE / nullif(sum(e.receita) FILTER (e.mes = s.mes - INTERVAL 1 YEAR), 0)::DOUBLE
           AS indice_receita
FROM statement s JOIN statement e ON e.mes <= s.mes
GROUP BY s.mes, s.receita, s.resultado_liquido
