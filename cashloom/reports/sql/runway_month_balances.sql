-- Month-end projected balances of the companies that run out of cash.
-- uses: projected_balance
SELECT *, (row_number() OVER (PARTITION BY empresa_id ORDER BY month_start))::INT AS month_number,
    month_number <= 6 AS charted
FROM (
    SELECT empresa_id, date_trunc('month', data)::DATE AS month_start, last(saldo ORDER BY data) AS saldo
    FROM projected_balance
    WHERE empresa_id IN (SELECT empresa_id FROM projected_balance WHERE saldo < 0)
    GROUP BY 1, 2
)
