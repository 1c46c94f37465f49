-- The collection list of the last closed year.
SELECT id_titulo, id_pessoa, data_vencimento, valor, status, codigo, tipo, categoria
FROM conta_receber JOIN plano_contas USING (id_conta)
WHERE status IN ('aberto', 'vencido') AND year(data_vencimento) = 2024 AND id_pessoa IS NOT NULL
