-- The flat columns that each resource's items really have.
-- uses: landed_items
WITH RECURSIVE nodes AS (
    SELECT empresa_id, data_execucao, recurso, row_number() OVER () AS item_row,
        NULL::VARCHAR AS column_path, item AS node
    FROM landed_items
    UNION ALL
    SELECT empresa_id, data_execucao, recurso, item_row, concat_ws('.', column_path, member.key), member.value
    FROM (
        SELECT *, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS member
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
)
SELECT recurso, column_path, count(DISTINCT item_row) AS item_count,
    count(DISTINCT (empresa_id, data_execucao)) AS run_count,
    min(data_execucao) AS first_seen, max(data_execucao) AS last_seen
FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
GROUP BY ALL
