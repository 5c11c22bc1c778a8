-- Monthly money in and out from manual projections.
-- uses: saved_projections
SELECT empresa_id, month_start,
    sum(if(tipo = 'entrada', valor_mensal, 0)) AS entradas, sum(if(tipo = 'entrada', 0, valor_mensal)) AS saidas
FROM (
    SELECT *, unnest(generate_series(data_ini, data_fim, INTERVAL 1 MONTH))::DATE AS month_start
    FROM saved_projections
    WHERE valor_mensal IS NOT NULL
)
GROUP BY ALL
