-- Every listed account with the outcome of its balance request.
-- uses: landed_items, landed_requests
SELECT empresa_id, data_execucao, parametro AS id_conta_financeira,
    CASE WHEN failed IS NULL THEN 'missing' WHEN failed THEN 'failed' WHEN item IS NULL THEN 'empty' ELSE 'ok' END
        AS outcome,
    TRY_CAST(regexp_extract(item->>'saldo_atual', '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS saldo_atual
FROM (
    SELECT DISTINCT empresa_id, data_execucao, item->>'id' AS parametro
    FROM landed_items
    WHERE recurso = 'contas_financeiras' AND (item->>'id') IS NOT NULL
)
LEFT JOIN (FROM landed_requests WHERE recurso = 'saldos_contas_financeiras')
    USING (empresa_id, data_execucao, parametro)
LEFT JOIN (
    SELECT DISTINCT ON (empresa_id, data_execucao, parametro) *
    FROM landed_items
    WHERE recurso = 'saldos_contas_financeiras'
    ORDER BY pagina
) USING (empresa_id, data_execucao, parametro)
