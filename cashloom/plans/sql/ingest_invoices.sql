-- Each run's invoices.
-- uses: landed_items
SELECT empresa_id, data_execucao, item->>'id' AS id, TRY_CAST(item->>'numero' AS BIGINT) AS numero,
    item->>'id_venda' AS id_venda, item_day AS data_emissao,
    TRY_CAST(regexp_extract(item->>'valor_total', '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS valor_total,
    item->>'status' AS status
FROM landed_items
WHERE recurso = 'notas_fiscais' AND in_window
