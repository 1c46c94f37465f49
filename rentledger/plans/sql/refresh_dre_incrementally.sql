-- The income statement rebuilt in full after all valid changes.
WITH judged AS (
    SELECT DISTINCT *, coalesce(
        id_titulo IS NOT NULL AND (operacao = 'exclusao' OR (
            operacao IN ('inclusao', 'alteracao')
            AND id_conta IN (SELECT id_conta FROM plano_contas)
            AND origem IN ('aluguel', 'comissao_venda', 'despesa_fixa', 'despesa_variavel', 'imposto')
            AND status IN ('aberto', 'pago', 'cancelado', 'vencido')
            AND data_vencimento >= data_emissao AND valor > 0
            AND (id_pessoa IS NULL OR id_pessoa IN (SELECT id_pessoa FROM pessoa))
            AND (id_imovel IS NULL OR id_imovel IN (SELECT id_imovel FROM imovel)))),
        false) AS valid
    FROM movimento_receber),
winners AS (
    SELECT * FROM judged WHERE valid
    QUALIFY row_number() OVER (
        PARTITION BY id_titulo ORDER BY ocorrido_em DESC, id_movimento DESC) = 1),
merged AS (
    SELECT * FROM conta_receber ANTI JOIN winners USING (id_titulo)
    UNION ALL BY NAME
    SELECT * EXCLUDE (id_movimento, id_lote, operacao, ocorrido_em, recebido_em, valid)
    FROM winners WHERE operacao <> 'exclusao'),
titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar),
statement AS (
    SELECT date_trunc('month', data_emissao)::DATE AS mes,
           coalesce(sum(signed) FILTER (tipo = 'receita'), 0)::DECIMAL(24, 2) AS receita,
           coalesce(-sum(signed) FILTER (tipo = 'despesa'), 0)::DECIMAL(24, 2) AS despesa,
           sum(signed)::DECIMAL(24, 2) AS resultado_liquido
    FROM titles JOIN plano_contas USING (id_conta)
    GROUP BY ALL),
changed_titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM merged
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar),
restated AS (
    SELECT date_trunc('month', data_emissao)::DATE AS mes,
           coalesce(sum(signed) FILTER (tipo = 'receita'), 0)::DECIMAL(24, 2) AS receita,
           coalesce(-sum(signed) FILTER (tipo = 'despesa'), 0)::DECIMAL(24, 2) AS despesa,
           sum(signed)::DECIMAL(24, 2) AS resultado_liquido
    FROM changed_titles JOIN plano_contas USING (id_conta)
    GROUP BY ALL)
SELECT r.*, (r.resultado_liquido - coalesce(s.resultado_liquido, 0))::DECIMAL(24, 2) AS ajuste
FROM restated r LEFT JOIN statement s USING (mes)
