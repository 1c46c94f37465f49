-- Runs of three or more months of late rent fees.
WITH RECURSIVE late AS (
    SELECT id_referencia AS id_contrato, date_trunc('month', data_emissao)::DATE AS mes,
           sum(valor) AS valor, sum(valor) FILTER (data_pagamento IS NULL) AS unpaid
    FROM conta_receber JOIN plano_contas USING (id_conta)
    WHERE codigo = '3.1.01' AND id_referencia IS NOT NULL AND status <> 'cancelado'
      AND coalesce(data_pagamento > last_day(data_emissao), true)
    GROUP BY ALL),
runs AS (
    SELECT l.*, l.mes AS inicio FROM late l
    ANTI JOIN late e ON e.id_contrato = l.id_contrato AND e.mes + INTERVAL 1 MONTH = l.mes
    UNION ALL
    SELECT l.*, r.inicio FROM runs r
    JOIN late l ON l.id_contrato = r.id_contrato AND l.mes = r.mes + INTERVAL 1 MONTH)
SELECT id_contrato, inicio, max(mes) AS fim, count(*)::INT AS meses,
       sum(valor)::DECIMAL(24, 2) AS valor,
       coalesce(sum(unpaid), 0)::DECIMAL(24, 2) AS valor_em_aberto
FROM runs GROUP BY id_contrato, inicio HAVING meses >= 3
