-- Each category's root, depth and path, unless its chain of parents loops.
-- uses: category_walks
SELECT empresa_id, id, reached AS root_id, (len(path) - 1)::INT AS depth, path, path IS NULL AS looped
FROM (SELECT DISTINCT empresa_id, id FROM categorias)
LEFT JOIN (FROM category_walks WHERE parent IS NULL) USING (empresa_id, id)
