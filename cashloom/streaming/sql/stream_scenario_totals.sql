-- The monthly totals of each company's last saved projections.
-- uses: manual_projection_series, current_scenarios
SELECT empresa_id, month_start, versao_id, entradas, saidas
FROM manual_projection_series JOIN current_scenarios USING (empresa_id)
