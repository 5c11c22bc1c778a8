-- Money in, money out and the closing balance of each month.
-- uses: company_months, cash_events, balance_anchors
SELECT m.empresa_id, month_start,
    coalesce(sum(money_in) FILTER (data BETWEEN month_start AND month_end), 0) AS entradas,
    coalesce(sum(money_out) FILTER (data BETWEEN month_start AND month_end), 0) AS saidas,
    any_value(year_anchor)
        - coalesce(sum(net) FILTER (kind = 'realised' AND data > month_end), 0)
        + coalesce(sum(net) FILTER (kind = 'pending' AND data <= month_end), 0) AS saldo
FROM company_months m
JOIN balance_anchors USING (empresa_id, month_start)
LEFT JOIN cash_events e ON e.empresa_id = m.empresa_id AND year(data) = year(month_start)
    AND (kind = 'realised' OR kind = 'pending' AND coalesce(data > last_payment, true))
GROUP BY ALL
