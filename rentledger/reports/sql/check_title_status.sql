-- Titles whose status or payment date is at odds with their other dates.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, * FROM conta_pagar),
judged AS (
    SELECT *, coalesce(data_pagamento <= DATE '2024-12-31', false) AS paid,
           data_vencimento < DATE '2024-12-31' AS past_due
    FROM titles WHERE data_emissao <= DATE '2024-12-31')
SELECT origem_sistema, id_titulo, status, valor,
       CASE WHEN data_pagamento < data_emissao THEN 'pago_antes_da_emissao'
            WHEN paid AND status <> 'pago' THEN 'pagamento_sem_baixa'
            WHEN NOT paid AND status = 'pago' THEN 'baixa_sem_pagamento'
            WHEN status = 'aberto' AND past_due THEN 'aberto_apos_vencimento'
            WHEN status = 'vencido' AND NOT past_due THEN 'vencido_antes_do_prazo' END AS problema
FROM judged WHERE problema IS NOT NULL
