-- Every person labelled by role and running number.
SELECT id_pessoa, tipo, row_number() OVER (PARTITION BY tipo ORDER BY id_pessoa) AS numero,
       CASE tipo WHEN 'cliente' THEN 'Cliente' WHEN 'consultor' THEN 'Consultor'
                 WHEN 'gerente' THEN 'Gerente' WHEN 'socio' THEN 'Sócio' END || ' ' || numero AS rotulo
FROM pessoa
