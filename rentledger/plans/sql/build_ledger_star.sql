-- Every title on a known account with its day, person, property and agent.
WITH titles AS (
    SELECT 'AR' AS origem_sistema, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, * REPLACE (-valor AS valor) FROM conta_pagar)
SELECT origem_sistema, id_titulo, data_emissao AS data_lancamento, year(data_emissao)::INT AS ano,
       quarter(data_emissao)::INT AS trimestre, t.valor, codigo,
       p.id_pessoa, coalesce(p.tipo, 'desconhecido') AS tipo_pessoa,
       i.id_imovel, coalesce(i.tipo, 'desconhecido') AS tipo_imovel, agent.id_pessoa AS id_consultor
FROM titles t
JOIN plano_contas USING (id_conta)
LEFT JOIN pessoa p ON p.id_pessoa = t.id_pessoa
LEFT JOIN imovel i ON i.id_imovel = t.id_imovel
LEFT JOIN contrato_locacao l ON l.id_contrato = t.id_referencia
LEFT JOIN venda_imovel v ON v.id_venda = t.id_referencia
LEFT JOIN pessoa agent
  ON agent.id_pessoa = CASE origem WHEN 'aluguel' THEN l.id_consultor WHEN 'comissao_venda' THEN v.id_consultor END
