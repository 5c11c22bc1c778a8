-- The typed projections of the current scenarios.
-- uses: current_scenarios
SELECT empresa_id, place, saved->>'id' AS id, saved->>'nome' AS nome, saved->>'tipo' AS tipo,
    date_trunc('month', TRY_CAST(regexp_extract(saved->>'data_ini', '^\d{4}-\d\d-\d\d') AS DATE))::DATE AS data_ini,
    date_trunc('month', TRY_CAST(regexp_extract(saved->>'data_fim', '^\d{4}-\d\d-\d\d') AS DATE))::DATE AS data_fim,
    TRY_CAST(regexp_extract(saved->>'valor_mensal', '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS valor_mensal,
    saved->>'data_fim' AS saved_end
FROM (
    SELECT empresa_id, unnest(projections) AS saved, generate_subscripts(projections, 1)::INT AS place
    FROM current_scenarios
)
