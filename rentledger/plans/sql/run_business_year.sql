-- The income statement of the open year, from empty books and with the feeds entered.
WITH months AS (
    SELECT day::DATE AS mes
    FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS series(day)),
accepted AS (
    SELECT DISTINCT p.*, i.valor_aluguel, i.valor_venda
    FROM proposta p JOIN imovel i USING (id_imovel)
    WHERE p.id_cliente IN (SELECT id_pessoa FROM pessoa)
      AND p.id_consultor IN (SELECT id_pessoa FROM pessoa)
      AND p.data_negocio IS NOT NULL AND p.taxa BETWEEN 0 AND 1
      AND CASE p.negocio
          WHEN 'locacao' THEN i.status = 'disponivel' AND coalesce(p.data_fim > p.data_negocio, true)
          WHEN 'venda' THEN i.status IN ('disponivel', 'alugado') END),
opened AS (
    SELECT id_proposta,
           (SELECT coalesce(max(id_contrato), 0) FROM contrato_locacao)
               + row_number() OVER (ORDER BY id_proposta) AS id_contrato,
           id_cliente, id_imovel, id_consultor, data_negocio AS data_inicio,
           coalesce(data_fim, last_day(data_negocio + INTERVAL 11 MONTH)) AS data_fim,
           valor_aluguel, taxa AS taxa_administracao, 'ativo' AS status
    FROM accepted WHERE negocio = 'locacao'),
renewed AS (
    SELECT * REPLACE (coalesce(
        (SELECT max(nova_data_fim) FROM renovacao_contrato r WHERE r.id_contrato = c.id_contrato),
        data_fim) AS data_fim)
    FROM contrato_locacao c),
noticed AS (
    SELECT *, (SELECT min(data_cancelamento) FROM aviso_cancelamento a
               WHERE a.id_contrato = c.id_contrato AND a.data_cancelamento > c.data_inicio
                 AND c.status = 'ativo') AS notice
    FROM renewed c),
cancelled AS (
    SELECT * EXCLUDE (notice) REPLACE (
               least(data_fim, notice) AS data_fim,
               if(notice IS NULL, status, 'cancelado') AS status),
           notice IS NOT NULL AS alterado
    FROM noticed),
leases AS (
    SELECT * EXCLUDE (criado_em, alterado) FROM cancelled UNION ALL BY NAME SELECT * FROM opened),
sold AS (
    SELECT id_proposta,
           (SELECT coalesce(max(id_venda), 0) FROM venda_imovel)
               + row_number() OVER (ORDER BY id_proposta) AS id_venda,
           id_imovel, id_cliente, id_consultor, data_negocio AS data_venda, valor_venda,
           taxa AS percentual_comissao
    FROM accepted WHERE negocio = 'venda'),
sales AS (SELECT * FROM venda_imovel UNION ALL BY NAME SELECT * FROM sold),
fees AS (
    SELECT 'aluguel' AS origem, id_contrato AS id_referencia, mes AS data_emissao,
           mes + 5 AS data_vencimento, id_conta,
           round(valor_aluguel::DECIMAL(24, 2) * taxa_administracao, 2)::DECIMAL(14, 2) AS valor,
           id_cliente AS id_pessoa, id_imovel, mes
    FROM leases
    JOIN months ON data_inicio <= last_day(mes) AND data_fim >= mes
    JOIN plano_contas ON codigo = '3.1.01'
    WHERE status IN ('ativo', 'cancelado') AND valor > 0),
commissions AS (
    SELECT 'comissao_venda' AS origem, id_venda AS id_referencia,
           (data_venda + to_months(parcela - 1))::DATE AS data_emissao,
           data_emissao + 7 AS data_vencimento, id_conta,
           round(valor_venda::DECIMAL(24, 2) * percentual_comissao * 0.5, 2)::DECIMAL(14, 2) AS valor,
           id_consultor AS id_pessoa, id_imovel, date_trunc('month', data_venda)::DATE AS mes, parcela
    FROM (SELECT *, unnest([1, 2]) AS parcela FROM sales)
    JOIN plano_contas ON codigo = '3.1.02'
    WHERE year(data_venda) = 2025 AND valor > 0),
costs AS (
    SELECT DISTINCT d.*, id_conta
    FROM despesa_informada d JOIN plano_contas USING (codigo)
    WHERE tipo = 'despesa' AND fornecedor IS NOT NULL AND valor > 0
      AND (origem = 'despesa_fixa' AND dias_vencimento >= 0
           OR origem = 'despesa_variavel' AND data_despesa IS NOT NULL)),
receivables AS (
    SELECT id_conta, data_emissao, valor FROM fees
    UNION ALL SELECT id_conta, data_emissao, valor FROM commissions),
taxes AS (
    SELECT date_trunc('month', data_emissao)::DATE AS mes, round(sum(valor) * 0.08, 2) AS tax
    FROM receivables JOIN plano_contas USING (id_conta)
    WHERE tipo = 'receita' AND year(data_emissao) = 2025
    GROUP BY ALL HAVING tax > 0),
titles AS (
    SELECT id_conta, data_emissao, valor AS signed FROM receivables
    UNION ALL SELECT id_conta, mes, -tax FROM taxes JOIN plano_contas ON codigo = '4.9.01'
    UNION ALL SELECT id_conta, mes, -valor FROM costs
              JOIN months ON origem = 'despesa_fixa' OR mes = date_trunc('month', data_despesa))
SELECT date_trunc('month', data_emissao)::DATE AS mes,
       coalesce(sum(signed) FILTER (tipo = 'receita'), 0)::DECIMAL(24, 2) AS receita,
       coalesce(-sum(signed) FILTER (tipo = 'despesa'), 0)::DECIMAL(24, 2) AS despesa,
       sum(signed)::DECIMAL(24, 2) AS resultado_liquido
FROM titles JOIN plano_contas USING (id_conta)
GROUP BY ALL
