-- Payroll and office costs at standard amounts in each month of the open year.
WITH standard(codigo, fornecedor, days, amount, role) AS (VALUES
    ('4.1.01', 'Folha - Consultores', 5, 3500, 'consultor'),
    ('4.1.02', 'Folha - Gerente', 5, 6500, 'gerente'),
    ('4.1.03', 'Pró-labore Sócios', 5, 8000, 'socio'),
    ('4.2.01', 'Locador Escritório', 3, 4500, 'gerente'),
    ('4.2.02', 'SaaS / Sistemas', 10, 1200, 'gerente'),
    ('4.2.03', 'Escritório Contábil', 12, 1500, 'gerente')),
monthly AS (SELECT *, make_date(2025, unnest(range(1, 13)), 1) AS data_emissao FROM standard),
counted AS (
    SELECT *, greatest((codigo LIKE '4.2.%')::INT, (
        SELECT count(*) FROM pessoa WHERE tipo = role AND criado_em::DATE <= last_day(data_emissao))) AS times
    FROM monthly)
SELECT id_conta, 'despesa_fixa' AS origem, fornecedor, data_emissao,
       data_emissao + days AS data_vencimento, data_emissao + days AS data_pagamento,
       (amount * times)::DECIMAL(14, 2) AS valor, 'pago' AS status, true AS recorrente
FROM counted JOIN plano_contas USING (codigo)
WHERE times > 0
