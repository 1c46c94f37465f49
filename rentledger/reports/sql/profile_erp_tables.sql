-- Each column's counts, range and mode. Values are ranked in their own type, then shown as text.
WITH cells AS (
    SELECT 'pessoa' AS tabela, * FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM pessoa) UNPIVOT (cell FOR coluna IN (*))
    UNION ALL SELECT 'imovel', * FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM imovel) UNPIVOT (cell FOR coluna IN (*))
    UNION ALL SELECT 'contrato_locacao', * FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM contrato_locacao) UNPIVOT (cell FOR coluna IN (*))
    UNION ALL SELECT 'renovacao_contrato', * FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM renovacao_contrato) UNPIVOT (cell FOR coluna IN (*))
    UNION ALL SELECT 'venda_imovel', * FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM venda_imovel) UNPIVOT (cell FOR coluna IN (*))
    UNION ALL SELECT 'plano_contas', * FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM plano_contas) UNPIVOT (cell FOR coluna IN (*))
    UNION ALL SELECT 'conta_receber', * FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM conta_receber) UNPIVOT (cell FOR coluna IN (*))
    UNION ALL SELECT 'conta_pagar', * FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM conta_pagar) UNPIVOT (cell FOR coluna IN (*))),
counted AS (
    SELECT tabela, coluna, count(*) AS n,
           CASE WHEN cell[2] = 'TIMESTAMP' THEN strftime(TRY_CAST(cell[1] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
                ELSE cell[1] END AS shown,
           CASE WHEN cell[2] SIMILAR TO 'BIGINT|DECIMAL.*' THEN TRY_CAST(cell[1] AS DECIMAL(38, 4)) END AS amount
    FROM cells GROUP BY ALL),
declared AS (
    SELECT table_name AS tabela, column_name AS coluna FROM information_schema.columns
    WHERE table_name IN ('pessoa', 'imovel', 'contrato_locacao', 'renovacao_contrato', 'venda_imovel',
                         'plano_contas', 'conta_receber', 'conta_pagar'))
SELECT tabela, coluna, coalesce(sum(n), 0)::BIGINT AS linhas,
       coalesce(sum(n) FILTER (shown IS NULL), 0)::BIGINT AS nulos, count(shown) AS distintos,
       first(shown ORDER BY amount, shown) FILTER (shown IS NOT NULL) AS minimo,
       last(shown ORDER BY amount, shown) FILTER (shown IS NOT NULL) AS maximo,
       first(shown ORDER BY n DESC, amount, shown) FILTER (shown IS NOT NULL) AS moda,
       coalesce(max(n) FILTER (shown IS NOT NULL), 0) AS frequencia
FROM declared LEFT JOIN counted USING (tabela, coluna)
GROUP BY tabela, coluna
