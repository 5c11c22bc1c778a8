-- The items of the requests that did not fail, marking those within their run's date window.
-- uses: latest_pages
SELECT *,
    CASE WHEN recurso IN ('contas_receber', 'contas_pagar') THEN item->>'data_vencimento'
        WHEN recurso = 'vendas' THEN item->>'data'
        WHEN recurso = 'notas_fiscais' THEN item->>'data_emissao' END AS day_text,
    TRY_CAST(regexp_extract(day_text, '^\d{4}-\d\d-\d\d') AS DATE) AS item_day,
    item_day IS NULL OR item_day BETWEEN data_execucao - INTERVAL 3 YEAR AND data_execucao + INTERVAL 3 YEAR
        AS in_window
FROM (
    SELECT empresa_id, data_execucao, recurso, parametro, pagina,
        unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM latest_pages
    WHERE NOT failed
)
