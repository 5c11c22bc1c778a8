-- Each run's yearly transfer windows, and which of them arrived.
-- uses: landed_requests
WITH RECURSIVE starts AS (
    SELECT DISTINCT empresa_id, data_execucao, (data_execucao - INTERVAL 3 YEAR)::DATE AS window_start,
        (data_execucao + INTERVAL 3 YEAR)::DATE AS range_end
    FROM respostas_api
    UNION ALL
    SELECT empresa_id, data_execucao, (window_start + INTERVAL 1 YEAR)::DATE + 1, range_end
    FROM starts
    WHERE window_start + INTERVAL 1 YEAR < range_end
)
SELECT w.empresa_id, w.data_execucao, window_start, window_end,
    CASE WHEN failed IS NULL THEN 'missing' WHEN failed THEN 'failed' ELSE 'ok' END AS outcome,
    coalesce(item_count, 0) AS item_count
FROM (SELECT *, least((window_start + INTERVAL 1 YEAR)::DATE, range_end) AS window_end FROM starts) w
LEFT JOIN landed_requests r ON r.empresa_id = w.empresa_id AND r.data_execucao = w.data_execucao
    AND recurso = 'transferencias' AND parametro = concat(window_start, '/', window_end)
