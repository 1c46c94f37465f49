-- Each property's yearly revenue and its share of the year's expenses.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar),
earnings AS (
    SELECT year(data_emissao)::INT AS ano, id_imovel,
           count(DISTINCT month(data_emissao))::INT AS meses, sum(valor)::DECIMAL(24, 2) AS receita
    FROM conta_receber JOIN plano_contas USING (id_conta)
    WHERE tipo = 'receita' AND id_imovel IS NOT NULL
    GROUP BY ALL),
expenses AS (
    SELECT year(data_emissao) AS ano, (-sum(signed) * 100)::HUGEINT AS spent
    FROM titles JOIN plano_contas USING (id_conta) WHERE tipo = 'despesa' GROUP BY ALL),
shares AS (
    SELECT e.*, greatest(coalesce(spent, 0), 0) AS cents,
           cents * meses // sum(meses) OVER (PARTITION BY ano) AS whole,
           cents * meses % sum(meses) OVER (PARTITION BY ano) AS remainder
    FROM earnings e LEFT JOIN expenses USING (ano)),
settled AS (
    SELECT *, row_number() OVER (PARTITION BY ano ORDER BY remainder DESC, id_imovel)
                  <= cents - sum(whole) OVER (PARTITION BY ano) AS extra
    FROM shares)
SELECT ano, id_imovel, meses, receita,
       ((whole + extra::INT)::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2) AS despesa_rateada,
       (receita - despesa_rateada)::DECIMAL(24, 2) AS resultado
FROM settled
