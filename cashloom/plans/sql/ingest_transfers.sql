-- Each run's distinct transfers.
-- uses: landed_items
SELECT DISTINCT empresa_id, data_execucao, item->>'id' AS id,
    TRY_CAST(regexp_extract(item->>'data', '^\d{4}-\d\d-\d\d') AS DATE) AS data,
    TRY_CAST(regexp_extract(item->>'valor', '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS valor,
    item->>'descricao' AS descricao, item->>'$.origem.id' AS origem_id, item->>'$.destino.id' AS destino_id
FROM landed_items
WHERE recurso = 'transferencias'
