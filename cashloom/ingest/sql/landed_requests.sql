-- The outcome of each request.
-- uses: latest_pages
SELECT empresa_id, data_execucao, recurso, parametro, failed, run_aborted,
    sum(if(failed, 0, len(items)))::BIGINT AS item_count
FROM latest_pages
GROUP BY ALL
