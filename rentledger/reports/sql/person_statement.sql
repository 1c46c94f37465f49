-- Every person's charges and payments with a running balance.
WITH held AS (SELECT * FROM conta_receber WHERE id_pessoa IS NOT NULL AND status <> 'cancelado'),
movements AS (
    SELECT id_pessoa, id_titulo, 'cobranca' AS evento, data_emissao AS data_evento, valor FROM held
    UNION ALL
    SELECT id_pessoa, id_titulo, 'pagamento', data_pagamento, -valor FROM held
    WHERE data_pagamento IS NOT NULL)
SELECT id_pessoa, row_number() OVER in_order AS ordem, id_titulo, evento, data_evento, valor,
       (sum(valor) OVER in_order)::DECIMAL(24, 2) AS saldo
FROM movements
WINDOW in_order AS (PARTITION BY id_pessoa ORDER BY data_evento, evento, id_titulo)
