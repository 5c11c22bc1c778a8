-- The outcome of each call's latest attempt.
-- uses: latest_pages
SELECT empresa_id, data_execucao, recurso, parametro, pagina, p.resposta_id,
    count(DISTINCT r.resposta_id) AS attempts, good, len(items) AS item_count
FROM latest_pages p JOIN respostas_api r USING (empresa_id, data_execucao, recurso, parametro, pagina)
GROUP BY ALL
