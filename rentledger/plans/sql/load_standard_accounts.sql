-- The standard accounts, matched against the stored chart and its titles.
WITH standard(codigo, id_padrao, tipo, categoria) AS (VALUES
    ('3.1.01', 1, 'receita', 'operacional'), ('3.1.02', 2, 'receita', 'operacional'),
    ('4.1.01', 3, 'despesa', 'administrativa'), ('4.1.02', 4, 'despesa', 'administrativa'),
    ('4.1.03', 5, 'despesa', 'administrativa'), ('4.2.01', 6, 'despesa', 'administrativa'),
    ('4.2.02', 7, 'despesa', 'administrativa'), ('4.2.03', 8, 'despesa', 'administrativa'),
    ('4.3.01', 9, 'despesa', 'operacional'), ('4.9.01', 10, 'despesa', 'tributaria')),
titles AS (
    SELECT 'AR' AS origem_sistema, valor AS signed, * FROM conta_receber
    UNION ALL BY NAME
    SELECT 'AP' AS origem_sistema, -valor AS signed, * FROM conta_pagar)
SELECT s.*, p.id_conta, coalesce(p.tipo = s.tipo AND p.categoria = s.categoria, false) AS confere,
       (SELECT count(*) FROM titles t WHERE t.id_conta = p.id_conta) AS titulos
FROM standard s LEFT JOIN plano_contas p USING (codigo)
