-- The projections left after the last accepted edit of each.
-- uses: saved_projections
WITH deciding AS (
    SELECT DISTINCT ON (empresa_id, alvo_id) *
    FROM cenario_edicoes
    WHERE acao = 'remover'
        OR acao = 'salvar' AND nome <> '' AND tipo IN ('entrada', 'saida') AND valor_mensal >= 0.01
            AND date_trunc('month', data_ini)::DATE <= date_trunc('month', data_fim)::DATE
    ORDER BY editado_em DESC, edicao_id DESC
)
SELECT empresa_id, alvo_id AS id, nome, tipo, date_trunc('month', data_ini)::DATE AS data_ini,
    date_trunc('month', data_fim)::DATE AS data_fim, valor_mensal, edicao_id
FROM deciding WHERE acao = 'salvar'
UNION ALL
SELECT empresa_id, id, nome, tipo, data_ini, data_fim, valor_mensal, NULL
FROM saved_projections p
WHERE id IS NOT NULL AND NOT EXISTS (FROM deciding d WHERE d.empresa_id = p.empresa_id AND alvo_id = p.id)
QUALIFY place = max(place) OVER (PARTITION BY empresa_id, id)
