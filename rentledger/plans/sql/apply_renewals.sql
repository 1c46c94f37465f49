-- Every lease with the end that its renewals give it.
WITH renewed AS (
    SELECT * REPLACE (coalesce(
        (SELECT max(nova_data_fim) FROM renovacao_contrato r WHERE r.id_contrato = c.id_contrato),
        data_fim) AS data_fim)
    FROM contrato_locacao c)
SELECT r.*, c.data_fim AS data_fim_anterior FROM renewed r JOIN contrato_locacao c USING (id_contrato)
