-- The first group and subgroup of each category in the tree.
SELECT DISTINCT ON (empresa_id, category.id)
    empresa_id, category.id AS categoria_id, descricao AS dre_grupo, subgroup.descricao AS dre_subgrupo
FROM (
    SELECT *, unnest(subgroup.categorias_financeiras) AS category
    FROM (
        SELECT empresa_id, posicao, descricao,
            unnest(subitens) AS subgroup, generate_subscripts(subitens, 1) AS place
        FROM categorias_dre
    )
)
WHERE category.id IS NOT NULL
ORDER BY posicao, place
