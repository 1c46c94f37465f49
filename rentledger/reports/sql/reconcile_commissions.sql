-- Days on which the posted commissions are not what the sale calls for.
WITH due AS (
    SELECT id_venda, unnest([data_venda, (data_venda + INTERVAL 1 MONTH)::DATE]) AS data_emissao,
           round(valor_venda::DECIMAL(24, 2) * percentual_comissao * 0.5, 2)::DECIMAL(14, 2)
               AS esperado
    FROM venda_imovel WHERE year(data_venda) BETWEEN 2021 AND 2024 AND esperado > 0),
posted AS (
    SELECT id_referencia AS id_venda, data_emissao, count(*) AS titulos, sum(valor) AS lancado
    FROM conta_receber WHERE origem = 'comissao_venda' AND id_referencia IS NOT NULL
    GROUP BY ALL),
compared AS (
    SELECT id_venda, data_emissao, coalesce(esperado, 0) AS esperado, coalesce(titulos, 0) AS titulos,
           coalesce(lancado, 0)::DECIMAL(24, 2) AS lancado
    FROM due FULL JOIN posted USING (id_venda, data_emissao))
SELECT *, CASE WHEN esperado = 0 THEN 'indevido'
               WHEN titulos = 0 THEN 'faltante'
               WHEN titulos > 1 THEN 'duplicado'
               WHEN lancado <> esperado THEN 'divergente' END AS problema
FROM compared WHERE problema IS NOT NULL
