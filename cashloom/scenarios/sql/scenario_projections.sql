-- Each projection with its broken entry rule, length and total.
-- uses: saved_projections
SELECT * EXCLUDE (saved_end),
    CASE WHEN data_ini IS NULL OR data_fim IS NULL OR valor_mensal IS NULL THEN 'unreadable'
        WHEN data_ini > data_fim THEN 'reversed'
        WHEN valor_mensal < 0.01 THEN 'amount'
        WHEN coalesce(tipo, '') NOT IN ('entrada', 'saida') THEN 'type'
        WHEN coalesce(nome, '') = '' THEN 'name' END AS problem,
    if(problem IN ('unreadable', 'reversed'), NULL, date_diff('month', data_ini, data_fim) + 1)::INT AS n_meses,
    n_meses * valor_mensal::DECIMAL(38,2) AS total
FROM saved_projections
