-- The scenario report and its closing balances, with all edits applied.
-- swaps: saved_projections -> edited_projections
-- swaps: current_scenarios -> edited_scenarios
-- uses: scenario_report, scenario_monthly_series
SELECT r.*, saldo FROM scenario_report r JOIN scenario_monthly_series USING (empresa_id, month_start)
