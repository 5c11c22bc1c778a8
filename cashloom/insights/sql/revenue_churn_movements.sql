-- Each month's change in contract revenue, by cause.
WITH billed AS (
    SELECT empresa_id, id_contrato, date_trunc('month', data)::DATE AS month_start, sum(total) AS revenue
    FROM vendas
    WHERE id_contrato IS NOT NULL AND data IS NOT NULL
    GROUP BY ALL
    HAVING sum(total) > 0
)
SELECT empresa_id, month_start, coalesce(sum(earlier.revenue), 0) AS opening,
    coalesce(sum(later.revenue) FILTER (earlier.revenue IS NULL), 0) AS gained,
    sum(greatest(later.revenue - earlier.revenue, 0)) AS expanded,
    sum(greatest(earlier.revenue - later.revenue, 0)) AS reduced,
    coalesce(sum(earlier.revenue) FILTER (later.revenue IS NULL), 0) AS lost,
    coalesce(sum(later.revenue), 0) AS closing,
    count(*) FILTER (later.revenue IS NULL) AS lost_contracts
FROM billed later
FULL JOIN (SELECT * REPLACE (last_day(month_start) + 1 AS month_start) FROM billed) earlier
    USING (empresa_id, id_contrato, month_start)
GROUP BY ALL
