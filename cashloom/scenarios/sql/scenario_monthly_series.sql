-- The monthly cash series with projections and renewals.
-- uses: monthly_cash_series, scenario_report
SELECT empresa_id, month_start, m.entradas + extra_ent AS entradas, m.saidas + extra_sai AS saidas,
    saldo + (
        SELECT coalesce(sum(e.extra_ent - e.extra_sai), 0) FROM scenario_report e
        WHERE e.empresa_id = m.empresa_id AND year(e.month_start) = year(m.month_start)
            AND e.month_start BETWEEN DATE '2026-06-01' AND m.month_start
    ) AS saldo
FROM monthly_cash_series m JOIN scenario_report USING (empresa_id, month_start)
