-- The revenue issued in every month.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS series(day)),
revenue AS (
    SELECT mes, coalesce((
               SELECT sum(valor) FROM conta_receber JOIN plano_contas USING (id_conta)
               WHERE tipo = 'receita' AND date_trunc('month', data_emissao) = mes),
           0)::DECIMAL(24, 2) AS base
    FROM months)
SELECT mes, base AS receita_mes FROM revenue
