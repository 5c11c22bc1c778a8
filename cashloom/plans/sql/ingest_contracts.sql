-- Each run's listed contracts and, if its listing did not fail, those that only its sales mention.
-- uses: landed_items, landed_requests, ingest_sales
WITH listed AS (
    SELECT empresa_id, data_execucao, item->>'id' AS id, item->>'status' AS status,
        TRY_CAST(item->>'numero' AS INT) AS numero,
        TRY_CAST(regexp_extract(item->>'data_inicio', '^\d{4}-\d\d-\d\d') AS DATE) AS data_inicio,
        TRY_CAST(regexp_extract(item->>'proximo_vencimento', '^\d{4}-\d\d-\d\d') AS DATE) AS proximo_vencimento,
        item->>'$.cliente.id' AS cliente_id, item->>'$.cliente.nome' AS cliente_nome
    FROM landed_items
    WHERE recurso = 'contratos'
)
SELECT *, false AS backfilled FROM listed
UNION ALL
SELECT empresa_id, data_execucao, id_contrato, if(max(data) OVER sales >= data_execucao, 'ATIVO', 'INATIVO'), 0,
    min(data) OVER sales, min(data) FILTER (data >= data_execucao) OVER sales,
    cliente_id, cliente_nome, true
FROM ingest_sales
SEMI JOIN (FROM landed_requests WHERE recurso = 'contratos' QUALIFY NOT bool_or(failed) OVER (
    PARTITION BY empresa_id, data_execucao)) USING (empresa_id, data_execucao)
ANTI JOIN (SELECT *, id AS id_contrato FROM listed) USING (empresa_id, data_execucao, id_contrato)
WHERE id_contrato IS NOT NULL
WINDOW sales AS (PARTITION BY empresa_id, data_execucao, id_contrato)
QUALIFY row_number() OVER (
    sales ORDER BY data DESC NULLS FIRST, id DESC NULLS LAST, cliente_id DESC NULLS LAST, cliente_nome DESC NULLS LAST
) = 1
