-- The projections that edits have set, and the saved ones that no accepted edit names.
-- uses: saved_projections, projection_edits_merge
SELECT empresa_id, tipo, data_ini, data_fim, valor_mensal FROM projection_edits_merge WHERE edicao_id IS NOT NULL
UNION ALL
SELECT empresa_id, tipo, data_ini, data_fim, valor_mensal
FROM saved_projections p
WHERE id IS NULL OR EXISTS (
    FROM projection_edits_merge m WHERE m.empresa_id = p.empresa_id AND m.id = p.id AND edicao_id IS NULL
)
