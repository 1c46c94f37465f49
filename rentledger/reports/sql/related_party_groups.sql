-- Clients grouped by spreading the smallest id through shared properties.
WITH RECURSIVE ties AS (
    SELECT id_cliente AS node, id_imovel FROM contrato_locacao
    UNION SELECT id_cliente, id_imovel FROM venda_imovel),
links AS (SELECT DISTINCT x.node AS a, y.node AS b FROM ties x JOIN ties y USING (id_imovel)),
labels(node, grupo) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM ties
    UNION ALL
    SELECT links.b, min(changed.grupo)
    FROM labels changed
    JOIN links ON links.a = changed.node
    JOIN recurring.labels held ON held.node = links.b AND changed.grupo < held.grupo
    GROUP BY links.b),
sizes AS (
    SELECT grupo, count(DISTINCT node) AS clientes, count(DISTINCT id_imovel) AS imoveis
    FROM labels JOIN ties USING (node) GROUP BY grupo)
SELECT node AS id_cliente, grupo, clientes, imoveis FROM labels JOIN sizes USING (grupo)
