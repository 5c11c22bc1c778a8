-- Each step from a category up through its parents, until a root or a repeat.
WITH RECURSIVE parents AS (
    SELECT empresa_id, id, (
        SELECT min(p.id) FROM categorias p WHERE p.empresa_id = c.empresa_id AND p.id = c.claimed
    ) AS parent
    FROM (SELECT empresa_id, id, min(categoria_pai) AS claimed FROM categorias GROUP BY ALL) c
), walks AS (
    SELECT empresa_id, id, id AS reached, [id] AS path, parent FROM parents
    UNION ALL
    SELECT w.empresa_id, w.id, p.id, list_prepend(p.id, path), p.parent
    FROM walks w JOIN parents p ON p.empresa_id = w.empresa_id AND p.id = w.parent
    WHERE NOT list_contains(path, p.id)
)
SELECT * FROM walks
