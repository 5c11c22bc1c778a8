-- The installments that differ between consecutive completed runs.
-- uses: landed_installments, landed_requests
WITH pairs AS (
    SELECT *, lag(data_execucao) OVER (PARTITION BY empresa_id ORDER BY data_execucao) AS previous_run
    FROM (SELECT DISTINCT empresa_id, data_execucao FROM landed_requests WHERE NOT run_aborted)
    QUALIFY previous_run IS NOT NULL
), versions AS (
    SELECT DISTINCT ON (empresa_id, data_execucao, tipo_evento, id)
        empresa_id AS company, data_execucao AS seen_on, tipo_evento, id, nao_pago,
        (status, data_vencimento, total, nao_pago) AS state
    FROM landed_installments
    WHERE id IS NOT NULL
    ORDER BY pagina, place
)
SELECT empresa_id, data_execucao, tipo_evento, id, previous_run,
    CASE WHEN earlier.seen_on IS NULL THEN 'added' WHEN later.seen_on IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    coalesce(later.nao_pago, 0)::DECIMAL(38,2) - coalesce(earlier.nao_pago, 0) AS nao_pago_delta
FROM (FROM pairs JOIN versions ON company = empresa_id AND seen_on = previous_run) earlier
FULL JOIN (FROM pairs JOIN versions ON company = empresa_id AND seen_on = data_execucao) later
    USING (empresa_id, data_execucao, previous_run, tipo_evento, id)
WHERE earlier.state IS DISTINCT FROM later.state
