-- Stored leases after renewals and cancellations, and the newly opened ones.
WITH accepted AS (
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
    SELECT * EXCLUDE (criado_em, alterado) FROM cancelled UNION ALL BY NAME SELECT * FROM opened)
SELECT * FROM leases
