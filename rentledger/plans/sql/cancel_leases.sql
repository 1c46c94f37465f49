-- Every lease after the valid cancellation notices.
WITH noticed AS (
    SELECT *, (SELECT min(data_cancelamento) FROM aviso_cancelamento a
               WHERE a.id_contrato = c.id_contrato AND a.data_cancelamento > c.data_inicio
                 AND c.status = 'ativo') AS notice
    FROM contrato_locacao c),
cancelled AS (
    SELECT * EXCLUDE (notice) REPLACE (
               least(data_fim, notice) AS data_fim,
               if(notice IS NULL, status, 'cancelado') AS status),
           notice IS NOT NULL AS alterado
    FROM noticed)
SELECT * FROM cancelled
