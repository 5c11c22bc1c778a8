-- Each company with a balance in each month of 2023 to 2029.
-- uses: company_balances
SELECT *, last_day(month_start) AS month_end
FROM (
    SELECT *, unnest(range(DATE '2023-01-01', DATE '2030-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM company_balances
)
