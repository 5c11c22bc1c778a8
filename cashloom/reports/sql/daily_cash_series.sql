-- Money in, money out and the balance on each day of 2026.
-- uses: cash_events, balance_anchors
SELECT d.empresa_id, d.data,
    coalesce(sum(money_in) FILTER (e.data = d.data), 0) AS entradas,
    coalesce(sum(money_out) FILTER (e.data = d.data), 0) AS saidas,
    any_value(month_anchor)
        - coalesce(sum(net) FILTER (kind = 'realised' AND e.data > d.data), 0)
        + coalesce(sum(net) FILTER (kind = 'pending' AND e.data <= d.data), 0) AS saldo
FROM (
    SELECT *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS data
    FROM balance_anchors
    WHERE year(month_start) = 2026
) d
LEFT JOIN (
    SELECT *, max(data) FILTER (kind = 'realised') OVER (PARTITION BY empresa_id, last_day(data)) AS last_paid
    FROM cash_events
    QUALIFY kind = 'realised' OR kind = 'pending' AND coalesce(data > last_paid, true)
) e ON e.empresa_id = d.empresa_id AND date_trunc('month', e.data)::DATE = month_start
GROUP BY ALL
