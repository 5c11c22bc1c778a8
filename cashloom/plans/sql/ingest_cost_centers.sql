-- Each run's cost centres.
-- uses: landed_items
SELECT empresa_id, data_execucao, item->>'id' AS id, item->>'nome' AS nome,
    TRY_CAST(item->>'ativo' AS BOOLEAN) AS ativo
FROM landed_items
WHERE recurso = 'centros_custo'
