-- Runs of empty days between two leases of a property.
WITH leases AS (SELECT * FROM contrato_locacao WHERE data_inicio <= data_fim),
last_before_a_gap AS (
    SELECT a.* FROM leases a
    ANTI JOIN leases b
        ON b.id_imovel = a.id_imovel AND a.data_fim + 1 BETWEEN b.data_inicio AND b.data_fim)
SELECT id_imovel, a.data_fim + 1 AS inicio, b.data_inicio - 1 AS fim, (fim - inicio + 1)::INT AS dias,
       a.id_contrato AS id_contrato_anterior, b.id_contrato AS id_contrato_seguinte,
       (b.valor_aluguel - a.valor_aluguel)::DECIMAL(14, 2) AS variacao_aluguel
FROM last_before_a_gap a JOIN leases b USING (id_imovel)
WHERE b.data_inicio > a.data_fim
QUALIFY row_number() OVER (
    PARTITION BY id_imovel, a.data_fim ORDER BY b.data_inicio, a.id_contrato, b.id_contrato) = 1
