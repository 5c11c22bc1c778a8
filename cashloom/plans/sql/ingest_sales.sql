-- Each run's sales.
-- uses: landed_items
SELECT empresa_id, data_execucao, item->>'id' AS id, item->>'id_contrato' AS id_contrato, item_day AS data,
    TRY_CAST(regexp_extract(item->>'total', '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS total,
    item->>'$.cliente.id' AS cliente_id, item->>'$.cliente.nome' AS cliente_nome
FROM landed_items
WHERE recurso = 'vendas' AND in_window
