-- Debtors by their arrears level at two consecutive month ends.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS series(day)),
levels AS (
    SELECT id_pessoa, mes, sum(valor) AS valor,
           least((max(last_day(mes) - data_vencimento) + 29) // 30, 4)::INT AS nivel
    FROM conta_receber
    JOIN months ON data_emissao <= last_day(mes) AND data_vencimento < last_day(mes)
               AND coalesce(data_pagamento > last_day(mes), true)
    WHERE id_pessoa IS NOT NULL AND status <> 'cancelado'
    GROUP BY ALL),
earlier AS (
    SELECT id_pessoa, (mes + INTERVAL 1 MONTH)::DATE AS mes, nivel AS previous FROM levels)
SELECT mes, coalesce(previous, 0) AS nivel_anterior, coalesce(levels.nivel, 0) AS nivel,
       count(*) AS pessoas, coalesce(sum(levels.valor), 0)::DECIMAL(24, 2) AS valor
FROM levels FULL JOIN earlier USING (id_pessoa, mes)
WHERE mes BETWEEN DATE '2021-02-01' AND DATE '2024-12-01'
GROUP BY ALL
