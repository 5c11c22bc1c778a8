-- The monthly cash that assumed renewals add.
-- uses: renewal_gap_scan, current_scenarios
SELECT empresa_id, month_start, sum(valor_base_renovacao) AS entradas, count(*) AS contract_count
FROM (
    SELECT *, unnest(generate_series(add_from, competencia_fim_renovacao, INTERVAL 1 MONTH))::DATE AS month_start
    FROM renewal_gap_scan
    WHERE empresa_id NOT IN (SELECT empresa_id FROM current_scenarios WHERE NOT renovacao_ativa)
)
GROUP BY ALL
