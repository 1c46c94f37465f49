-- The rent fees billed while each sale was the one in force.
WITH fees AS (
    SELECT id_venda, valor, data_emissao
    FROM conta_receber JOIN plano_contas USING (id_conta) JOIN venda_imovel USING (id_imovel)
    WHERE codigo = '3.1.01' AND data_venda <= data_emissao
    QUALIFY row_number() OVER (PARTITION BY id_titulo ORDER BY data_venda DESC, id_venda DESC) = 1)
SELECT id_venda, id_imovel, id_cliente, data_venda, count(valor) AS titulos,
       coalesce(sum(valor), 0)::DECIMAL(24, 2) AS valor, max(data_emissao) AS ultima_emissao
FROM venda_imovel LEFT JOIN fees USING (id_venda)
GROUP BY ALL
