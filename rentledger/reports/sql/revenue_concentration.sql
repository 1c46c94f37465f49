-- Tenants ranked and classed by the revenue they bring.
WITH tenants AS (
    SELECT id_pessoa, sum(valor)::DECIMAL(24, 2) AS receita
    FROM conta_receber JOIN plano_contas USING (id_conta)
    WHERE origem = 'aluguel' AND tipo = 'receita' AND id_pessoa IS NOT NULL
    GROUP BY ALL HAVING receita > 0),
ranked AS (
    SELECT *, row_number() OVER best AS posicao, sum(receita) OVER best AS so_far,
           sum(receita) OVER () AS everything
    FROM tenants WINDOW best AS (ORDER BY receita DESC, id_pessoa))
SELECT id_pessoa, receita, posicao, so_far::DOUBLE / everything::DOUBLE AS parcela_acumulada,
       CASE WHEN (so_far - receita) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - receita) * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS classe
FROM ranked
