-- Each run's categories.
-- uses: landed_items
SELECT empresa_id, data_execucao, item->>'id' AS id, item->>'nome' AS nome, item->>'tipo' AS tipo,
    item->>'categoria_pai' AS categoria_pai, item->>'entrada_dre' AS entrada_dre
FROM landed_items
WHERE recurso = 'categorias'
