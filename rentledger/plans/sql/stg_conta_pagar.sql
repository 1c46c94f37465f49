-- The payables, unchanged.
SELECT * FROM conta_pagar
