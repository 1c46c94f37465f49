-- Bills that follow a like one within a week.
WITH bills AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(fornecedor)), '[\s\v\x{85}\p{Z}]+', ' ', 'g'))
                  AS supplier
    FROM conta_pagar WHERE status <> 'cancelado' AND supplier <> '')
SELECT id_titulo, fornecedor, data_emissao, valor, lag(id_titulo) OVER alike AS id_anterior,
       (data_emissao - lag(data_emissao) OVER alike)::INT AS dias
FROM bills
WINDOW alike AS (PARTITION BY supplier, id_conta, valor ORDER BY data_emissao, id_titulo)
QUALIFY dias <= 7
