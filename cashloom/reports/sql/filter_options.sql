-- The years, cost centres and categories that each company can filter by.
-- uses: category_names
SELECT empresa_id, 'ano' AS kind,
    (row_number() OVER (PARTITION BY empresa_id ORDER BY ano DESC))::INT AS place, ano::VARCHAR AS label
FROM (SELECT DISTINCT empresa_id, year(data_vencimento) AS ano FROM contas_receber WHERE ano IS NOT NULL)
UNION ALL
SELECT empresa_id, 'centro', (row_number() OVER (PARTITION BY empresa_id ORDER BY nome))::INT, nome
FROM centros_custo WHERE nome IS NOT NULL
UNION ALL
SELECT empresa_id, 'categoria', (row_number() OVER (PARTITION BY empresa_id ORDER BY nome))::INT, nome
FROM category_names
