-- Each property's rent, fees and net payout in each month of the open year.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS series(day))
SELECT mes, id_imovel, count(*) AS contratos, sum(valor_aluguel)::DECIMAL(24, 2) AS aluguel,
       sum(greatest(round(valor_aluguel::DECIMAL(24, 2) * taxa_administracao, 2), 0))
           ::DECIMAL(24, 2) AS taxas,
       (aluguel - taxas)::DECIMAL(24, 2) AS repasse
FROM contrato_locacao JOIN months ON data_inicio <= last_day(mes) AND data_fim >= mes
WHERE status IN ('ativo', 'cancelado')
GROUP BY mes, id_imovel
