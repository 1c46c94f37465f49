-- The leases, unchanged.
SELECT * FROM contrato_locacao
