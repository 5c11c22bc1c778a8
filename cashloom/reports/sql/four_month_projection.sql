-- Expected net cash of this month and the next three.
-- uses: cash_summary_report
SELECT empresa_id, month_start, liquido
FROM cash_summary_report
WHERE month_start BETWEEN DATE '2026-06-01' AND DATE '2026-09-01'
