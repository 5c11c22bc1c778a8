-- Open, realised and overdue revenue and expense of each company and month.
-- uses: company_months, cash_events
SELECT empresa_id, month_start,
    coalesce(sum(money_in) FILTER (is_ahead), 0) AS rec_aberto,
    coalesce(sum(money_in) FILTER (is_realised), 0) AS rec_realizado,
    coalesce(sum(money_in) FILTER (is_overdue), 0) AS cr_vencidas,
    coalesce(sum(money_out) FILTER (is_ahead), 0) AS des_aberto,
    coalesce(sum(money_out) FILTER (is_realised), 0) AS des_realizado,
    coalesce(sum(money_out) FILTER (is_overdue), 0) AS cp_vencidas
FROM (
    SELECT *,
        kind = 'open' AND data BETWEEN DATE '2026-06-15' AND month_end AS is_ahead,
        kind = 'realised' AND data BETWEEN month_start AND month_end AS is_realised,
        kind = 'open' AND data < DATE '2026-06-15' AS is_overdue
    FROM company_months LEFT JOIN cash_events USING (empresa_id)
)
GROUP BY ALL
