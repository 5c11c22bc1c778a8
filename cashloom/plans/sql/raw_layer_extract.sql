-- Each run's requests, failures and items by resource.
-- uses: landed_requests
SELECT empresa_id, data_execucao, recurso, count(*) AS requests, count(*) FILTER (failed) AS failed_requests,
    sum(item_count)::BIGINT AS item_count, run_aborted
FROM landed_requests
GROUP BY ALL
