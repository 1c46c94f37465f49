-- The receivables, unchanged.
SELECT * FROM conta_receber
