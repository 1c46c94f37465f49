-- The leases and renewals that remain after the purge.
WITH purged AS (
    SELECT id_contrato FROM contrato_locacao
    WHERE status IN ('encerrado', 'cancelado') AND data_fim < DATE '2023-01-01')
SELECT 'contrato_locacao' AS tabela, id_contrato AS id, id_contrato, data_fim
FROM contrato_locacao ANTI JOIN purged USING (id_contrato)
UNION ALL
SELECT 'renovacao_contrato', id_renovacao, id_contrato, nova_data_fim
FROM renovacao_contrato ANTI JOIN purged USING (id_contrato)
