-- Today's balance carried back or forward to each month and year.
-- uses: company_months, cash_events
SELECT empresa_id, month_start,
    any_value(saldo_atual) + sum(CASE
        WHEN month_start < DATE '2026-06-01' AND kind = 'realised' AND data > month_end THEN -net
        WHEN month_start > DATE '2026-06-01' AND kind = 'pending'
            AND data > last_payment AND data < month_start THEN net
        ELSE 0 END) AS month_anchor,
    any_value(saldo_atual) + sum(CASE
        WHEN year(month_start) < 2026 AND kind = 'realised' AND year(data) > year(month_start) THEN -net
        WHEN year(month_start) > 2026 AND kind = 'pending'
            AND data > last_payment AND year(data) < year(month_start) THEN net
        ELSE 0 END) AS year_anchor
FROM company_months LEFT JOIN cash_events USING (empresa_id)
GROUP BY ALL
