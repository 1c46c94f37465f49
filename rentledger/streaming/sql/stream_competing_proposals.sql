-- Lease requests and sale deals for one property that came within a week.
SELECT DISTINCT r.id_proposta AS id_locacao, b.id_proposta AS id_compra, id_imovel,
       greatest(r.recebido_em, b.recebido_em) AS alerta_em,
       coalesce(r.id_cliente = b.id_cliente, false) AS mesmo_cliente
FROM proposta r JOIN proposta b USING (id_imovel)
WHERE r.negocio = 'locacao' AND b.negocio = 'venda'
  AND b.recebido_em BETWEEN r.recebido_em - INTERVAL 168 HOUR AND r.recebido_em + INTERVAL 168 HOUR
