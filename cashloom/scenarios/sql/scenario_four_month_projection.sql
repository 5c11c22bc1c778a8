-- The four-month projection with projections and renewals.
-- uses: four_month_projection, manual_projection_series, renewal_series
SELECT empresa_id, month_start, p.liquido AS base_net, coalesce(m.entradas - m.saidas, 0) AS manual_net,
    coalesce(r.entradas, 0) AS renewals, base_net + manual_net + renewals AS liquido
FROM four_month_projection p
LEFT JOIN manual_projection_series m USING (empresa_id, month_start)
LEFT JOIN renewal_series r USING (empresa_id, month_start)
