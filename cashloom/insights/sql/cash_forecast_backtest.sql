-- What each completed run projected for the past months of its horizon, and what really moved.
-- uses: landed_requests, landed_installments, payments_extract, cash_events
WITH expected AS (
    SELECT p.empresa_id, p.data_execucao, p.data_pagamento AS data, tipo_evento, valor_liquido AS amount
    FROM payments_extract p
    JOIN landed_installments i
        ON i.empresa_id = p.empresa_id AND i.data_execucao = p.data_execucao AND i.id = p.id_parcela
    WHERE p.data_pagamento < p.data_execucao
    UNION ALL
    SELECT empresa_id, data_execucao, data_vencimento, tipo_evento, nao_pago
    FROM landed_installments
    WHERE upper(status) = 'PENDING' AND data_vencimento >= data_execucao
), horizon AS (
    SELECT DISTINCT empresa_id, data_execucao, months_ahead::INT AS months_ahead,
        (date_trunc('month', data_execucao) + to_months(months_ahead::INT))::DATE AS month_start
    FROM landed_requests, range(4) AS ahead(months_ahead)
    WHERE NOT run_aborted
)
SELECT empresa_id, data_execucao, month_start, months_ahead,
    coalesce(expected_in, 0) AS projected_in, coalesce(expected_out, 0) AS projected_out,
    coalesce(moved_in, 0) AS realised_in, coalesce(moved_out, 0) AS realised_out,
    (realised_in - realised_out) - (projected_in - projected_out) AS net_error
FROM horizon
LEFT JOIN (
    SELECT empresa_id, data_execucao, date_trunc('month', data)::DATE AS month_start,
        sum(amount) FILTER (tipo_evento = 'RECEITA') AS expected_in,
        sum(amount) FILTER (tipo_evento = 'DESPESA') AS expected_out
    FROM expected GROUP BY ALL
) USING (empresa_id, data_execucao, month_start)
LEFT JOIN (
    SELECT empresa_id, date_trunc('month', data)::DATE AS month_start,
        sum(money_in) AS moved_in, sum(money_out) AS moved_out
    FROM cash_events WHERE kind = 'realised' GROUP BY ALL
) USING (empresa_id, month_start)
WHERE month_start < DATE '2026-06-01'
