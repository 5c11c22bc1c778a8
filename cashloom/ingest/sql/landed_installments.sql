-- The typed receivables and payables of each run, with their page and place.
-- uses: landed_items
SELECT empresa_id, data_execucao, if(recurso = 'contas_receber', 'RECEITA', 'DESPESA') AS tipo_evento,
    item->>'id' AS id, item->>'status' AS status, item_day AS data_vencimento,
    TRY_CAST(regexp_extract(item->>'data_competencia', '^\d{4}-\d\d-\d\d') AS DATE) AS data_competencia,
    TRY_CAST(regexp_extract(item->>'data_pagamento', '^\d{4}-\d\d-\d\d') AS DATE) AS data_pagamento,
    TRY_CAST(regexp_extract(item->>'total', '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS total,
    TRY_CAST(regexp_extract(item->>'pago', '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS pago,
    TRY_CAST(regexp_extract(item->>'nao_pago', '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS nao_pago,
    item->>'$.cliente.id' AS cliente_id, item->>'$.cliente.nome' AS cliente_nome,
    item->>'$.fornecedor.id' AS fornecedor_id, item->>'$.fornecedor.nome' AS fornecedor_nome,
    from_json(json_extract(item, '$.categorias'), '[{"id": "VARCHAR", "nome": "VARCHAR"}]') AS categorias,
    pagina, place
FROM landed_items
WHERE recurso IN ('contas_receber', 'contas_pagar') AND in_window
