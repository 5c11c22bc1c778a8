-- The cash figures of the commercial view, beside those that no filter changes.
-- uses: company_months, cash_events, cash_runway
SELECT empresa_id, month_start,
    coalesce(sum(money_in) FILTER (commercial AND is_expected), 0) AS entradas,
    coalesce(sum(money_out) FILTER (commercial AND is_expected), 0) AS saidas,
    coalesce(sum(net) FILTER (commercial AND is_expected), 0) AS liquido,
    coalesce(sum(money_in) FILTER (commercial AND is_ahead), 0) AS rec_aberto,
    coalesce(sum(money_in) FILTER (commercial AND is_realised), 0) AS rec_realizado,
    coalesce(sum(money_out) FILTER (commercial AND is_ahead), 0) AS des_aberto,
    coalesce(sum(money_out) FILTER (commercial AND is_realised), 0) AS des_realizado,
    saldo_atual,
    coalesce(sum(money_in) FILTER (is_overdue), 0) AS cr_vencidas,
    coalesce(sum(money_out) FILTER (is_overdue), 0) AS cp_vencidas,
    runway
FROM (
    SELECT *,
        data BETWEEN month_start AND month_end
            AND kind = if(data < DATE '2026-06-15', 'realised', 'pending') AS is_expected,
        kind = 'open' AND data BETWEEN DATE '2026-06-15' AND month_end AS is_ahead,
        kind = 'realised' AND data BETWEEN month_start AND month_end AS is_realised,
        kind = 'open' AND data < DATE '2026-06-15' AS is_overdue
    FROM company_months
    JOIN (SELECT empresa_id, runway FROM cash_runway) USING (empresa_id)
    LEFT JOIN cash_events USING (empresa_id)
)
GROUP BY ALL
