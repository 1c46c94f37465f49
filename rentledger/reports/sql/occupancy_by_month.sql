-- Property-days in stock and let, counted day by day.
WITH stock AS (
    SELECT id_imovel, tipo, unnest(generate_series(
               greatest(criado_em::DATE, DATE '2021-01-01'), DATE '2025-12-31', INTERVAL 1 DAY)) AS day
    FROM imovel),
let AS (
    SELECT DISTINCT id_imovel, true AS is_let, unnest(generate_series(
               data_inicio, least(data_fim, DATE '2025-12-31'), INTERVAL 1 DAY)) AS day
    FROM contrato_locacao)
SELECT date_trunc('month', day)::DATE AS mes, tipo, count(DISTINCT id_imovel) AS imoveis,
       count(*) AS dias_estoque, count(is_let) AS dias_alugados,
       count(is_let) / count(*) AS ocupacao
FROM stock LEFT JOIN let USING (id_imovel, day)
GROUP BY ALL
