-- Each company's least-squares revenue trend over this month and the next three.
WITH sold AS (
    SELECT empresa_id, date_diff('month', DATE '2026-06-01', data) AS month_number, sum(total) AS revenue
    FROM vendas WHERE data < DATE '2026-06-01' GROUP BY ALL
), lines AS (
    SELECT empresa_id, count(*)::INT AS history_months,
        regr_slope(coalesce(revenue, 0), month_number) AS slope,
        regr_intercept(coalesce(revenue, 0), month_number) AS intercept
    FROM (SELECT empresa_id, unnest(range(min(month_number), 0)) AS month_number FROM sold GROUP BY empresa_id)
    LEFT JOIN sold USING (empresa_id, month_number)
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT empresa_id, make_date(2026, 6 + ahead, 1) AS month_start, history_months, slope,
    greatest(intercept + slope * ahead, 0) AS forecast_mrr
FROM (SELECT *, unnest([0, 1, 2, 3]) AS ahead FROM lines)
