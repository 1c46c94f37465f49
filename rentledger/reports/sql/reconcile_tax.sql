-- Each closed month's tax as due and as posted.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS series(day)),
revenue AS (
    SELECT mes, coalesce((
               SELECT sum(valor) FROM conta_receber JOIN plano_contas USING (id_conta)
               WHERE tipo = 'receita' AND date_trunc('month', data_emissao) = mes),
           0)::DECIMAL(24, 2) AS base
    FROM months),
compared AS (
    SELECT *, round(base * 0.08, 2)::DECIMAL(24, 2) AS devido,
           coalesce((SELECT sum(valor) FROM conta_pagar JOIN plano_contas USING (id_conta)
                     WHERE codigo = '4.9.01' AND date_trunc('month', data_emissao) = mes),
                    0)::DECIMAL(24, 2) AS lancado
    FROM revenue)
SELECT *, (devido - lancado)::DECIMAL(24, 2) AS diferenca,
       (sum(diferenca) OVER (ORDER BY mes))::DECIMAL(24, 2) AS diferenca_acumulada
FROM compared
