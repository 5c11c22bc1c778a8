-- The run from which each company's published rows of each table come.
-- uses: daily_etl_run
SELECT DISTINCT ON (empresa_id, table_name) empresa_id, table_name, data_execucao, row_count,
    data_execucao < last_run AS stale
FROM (SELECT *, max(data_execucao) OVER (PARTITION BY empresa_id) AS last_run FROM daily_etl_run)
WHERE layer = 'analytics' AND row_count > 0
ORDER BY data_execucao DESC
