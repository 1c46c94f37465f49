-- The titles by side, month of issue and month due.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, * FROM conta_pagar)
SELECT origem_sistema, date_trunc('month', data_emissao)::DATE AS mes_emissao,
       date_trunc('month', data_vencimento)::DATE AS mes_vencimento, count(*) AS titulos,
       sum(valor)::DECIMAL(24, 2) AS valor, min(data_vencimento) AS primeiro_vencimento,
       max(data_vencimento) AS ultimo_vencimento
FROM titles GROUP BY ALL
