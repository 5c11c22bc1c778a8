-- The first group and subgroup of each category in a run's tree, however its lists were sent.
-- uses: landed_items
WITH groups AS (
    SELECT *, item->>'subitens' AS sent,
        coalesce(TRY_CAST(sent AS JSON), TRY_CAST(replace(sent, '''', '"') AS JSON)) AS nested,
        if(json_type(nested) = 'ARRAY', json_extract(nested, '$[*]'), [nested]) AS members
    FROM landed_items
    WHERE recurso = 'categorias_dre'
), subgroups AS (
    SELECT *, subgroup->>'$.categorias_financeiras' AS sent,
        coalesce(TRY_CAST(sent AS JSON), TRY_CAST(replace(sent, '''', '"') AS JSON)) AS nested,
        if(json_type(nested) = 'ARRAY', json_extract(nested, '$[*]'), [nested]) AS members
    FROM (
        SELECT empresa_id, data_execucao, pagina, place, item,
            unnest(members) AS subgroup, generate_subscripts(members, 1) AS subgroup_place
        FROM groups
    )
)
SELECT DISTINCT ON (empresa_id, data_execucao, categoria_id) empresa_id, data_execucao, categoria_id,
    item->>'descricao' AS dre_grupo, subgroup->>'descricao' AS dre_subgrupo
FROM (SELECT *, json_extract_string(unnest(members), '$.id') AS categoria_id FROM subgroups)
WHERE categoria_id IS NOT NULL
ORDER BY pagina, place, subgroup_place
