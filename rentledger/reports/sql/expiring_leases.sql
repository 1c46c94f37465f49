-- Active leases that end within sixty days of the first of a month.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS series(day))
SELECT mes, id_contrato, id_cliente, id_consultor, data_fim, (data_fim - mes)::INT AS dias_restantes
FROM contrato_locacao JOIN months ON data_fim - mes BETWEEN 0 AND 60
WHERE status = 'ativo'
