-- Each company's references, and those without a target, for five links between the tables.
-- uses: installment_rows, statement_tree_flatten
WITH pointers AS (
    SELECT empresa_id, 'payment_installment' AS link, id_parcela AS id FROM baixas
    UNION ALL SELECT empresa_id, 'sale_contract', id_contrato FROM vendas
    UNION ALL SELECT empresa_id, 'installment_category', unnest([e.id FOR e IN categorias]) FROM installment_rows
    UNION ALL SELECT empresa_id, 'installment_centre', unnest([e.id FOR e IN centros_de_custo]) FROM installment_rows
    UNION ALL SELECT empresa_id, 'category_tree', id FROM categorias
), targets AS (
    SELECT empresa_id, 'payment_installment' AS link, id FROM installment_rows
    UNION SELECT empresa_id, 'sale_contract', id FROM contratos
    UNION SELECT empresa_id, 'installment_category', id FROM categorias
    UNION SELECT empresa_id, 'installment_centre', id FROM centros_custo
    UNION SELECT empresa_id, 'category_tree', categoria_id FROM statement_tree_flatten
)
SELECT empresa_id, link, count(*) AS reference_count, count(*) FILTER (found IS NULL) AS orphan_count,
    count(DISTINCT id) FILTER (found IS NULL) AS orphan_ids
FROM pointers LEFT JOIN (SELECT *, true AS found FROM targets) USING (empresa_id, link, id)
WHERE id <> ''
GROUP BY ALL
