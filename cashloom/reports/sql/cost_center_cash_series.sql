-- The monthly series of 2026 under each cost-centre name.
-- uses: company_months, cash_events, balance_anchors
SELECT m.empresa_id, centro, month_start,
    coalesce(sum(money_in) FILTER (data BETWEEN month_start AND month_end), 0) AS entradas,
    coalesce(sum(money_out) FILTER (data BETWEEN month_start AND month_end), 0) AS saidas,
    any_value(year_anchor)
        - coalesce(sum(net) FILTER (kind = 'realised' AND data > month_end), 0)
        + coalesce(sum(net) FILTER (kind = 'pending' AND data <= month_end), 0) AS saldo
FROM company_months m
JOIN balance_anchors USING (empresa_id, month_start)
JOIN (SELECT DISTINCT empresa_id, nome AS centro FROM centros_custo WHERE nome IS NOT NULL) USING (empresa_id)
LEFT JOIN cash_events e ON e.empresa_id = m.empresa_id AND year(data) = year(month_start)
    AND list_contains(centres, centro)
    AND (kind = 'realised' OR kind = 'pending' AND coalesce(data > last_payment, true))
WHERE year(month_start) = 2026
GROUP BY ALL
