-- Pairs of leases of one property that share a day.
SELECT a.id_contrato AS id_contrato_a, b.id_contrato AS id_contrato_b, id_imovel,
       greatest(a.data_inicio, b.data_inicio) AS inicio, least(a.data_fim, b.data_fim) AS fim,
       (fim - inicio + 1)::INT AS dias, a.id_cliente = b.id_cliente AS mesmo_cliente
FROM contrato_locacao a JOIN contrato_locacao b USING (id_imovel)
WHERE a.id_contrato < b.id_contrato AND inicio <= fim
