-- Each company's latest run that was not aborted.
-- uses: landed_requests
SELECT empresa_id, max(data_execucao) AS data_execucao FROM landed_requests WHERE NOT run_aborted GROUP BY ALL
