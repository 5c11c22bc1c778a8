-- How each run's requests for payments turned out.
-- uses: followed_up_installments, landed_requests
SELECT empresa_id, data_execucao, count(is_candidate) AS candidates,
    count(*) FILTER (NOT failed AND item_count > 0) AS answered_ids,
    count(*) FILTER (NOT failed AND item_count = 0) AS empty_ids,
    count(*) FILTER (failed) AS failed_ids,
    count(*) FILTER (is_candidate AND failed IS NULL) AS unrequested_ids,
    coalesce(sum(item_count), 0)::BIGINT AS payment_rows
FROM (SELECT DISTINCT empresa_id, data_execucao FROM respostas_api)
LEFT JOIN (FROM followed_up_installments WHERE is_candidate) USING (empresa_id, data_execucao)
LEFT JOIN (FROM landed_requests WHERE recurso = 'baixas') USING (empresa_id, data_execucao, parametro)
GROUP BY ALL
