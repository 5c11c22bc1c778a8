-- Each paged listing against the total that it declares.
-- uses: latest_pages
SELECT empresa_id, data_execucao, recurso, parametro, good_pages, item_count, declared_total,
    greatest(ceil(declared_total / 100), 1)::BIGINT AS expected_pages,
    CASE WHEN failed THEN 'failed'
        WHEN declared_total IS NULL THEN 'no_total'
        WHEN NOT list_has_all(pages, range(1, expected_pages + 1)) THEN 'missing_pages'
        WHEN item_count <> declared_total THEN 'count_mismatch'
        ELSE 'complete' END AS verdict
FROM (
    SELECT empresa_id, data_execucao, recurso, parametro, failed, list(pagina) AS pages,
        count(*) FILTER (good) AS good_pages, sum(len(items))::BIGINT AS item_count,
        last(declared ORDER BY pagina) FILTER (declared IS NOT NULL) AS declared_total
    FROM (
        SELECT *, [
            json_extract_string(e, '$')::BIGINT
            FOR e IN json_extract(body, ['$.itens_totais', '$.total_itens', '$.paginacao.total_itens'])
            IF regexp_full_match(e::VARCHAR, '-?\d+|"\d+"')
        ][1] AS declared
        FROM latest_pages
        WHERE recurso NOT IN ('categorias_dre', 'saldos_contas_financeiras', 'baixas')
    )
    GROUP BY ALL
)
