-- The monthly cash summary with the scenario's extras.
-- uses: cash_summary_report, manual_projection_series, renewal_series
SELECT empresa_id, month_start, saldo_atual,
    coalesce(m.entradas, 0) + coalesce(r.entradas, 0) AS extra_ent, coalesce(m.saidas, 0) AS extra_sai,
    c.entradas + extra_ent AS entradas, c.saidas + extra_sai AS saidas,
    c.liquido + extra_ent - extra_sai AS liquido, runway, funding_date
FROM cash_summary_report c
LEFT JOIN manual_projection_series m USING (empresa_id, month_start)
LEFT JOIN renewal_series r USING (empresa_id, month_start)
