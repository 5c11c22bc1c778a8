-- Repeated ids in the raw tables, with their number of different rows.
SELECT table_name, empresa_id, id, sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM (
    SELECT 'contas_receber' AS table_name, empresa_id, id, count(*) AS copies FROM contas_receber t GROUP BY 2, 3, t
    UNION ALL SELECT 'contas_pagar', empresa_id, id, count(*) FROM contas_pagar t GROUP BY 2, 3, t
    UNION ALL SELECT 'baixas', empresa_id, id, count(*) FROM baixas t GROUP BY 2, 3, t
    UNION ALL SELECT 'vendas', empresa_id, id, count(*) FROM vendas t GROUP BY 2, 3, t
    UNION ALL SELECT 'contratos', empresa_id, id, count(*) FROM contratos t GROUP BY 2, 3, t
    UNION ALL SELECT 'categorias', empresa_id, id, count(*) FROM categorias t GROUP BY 2, 3, t
    UNION ALL SELECT 'centros_custo', empresa_id, id, count(*) FROM centros_custo t GROUP BY 2, 3, t
)
WHERE id IS NOT NULL
GROUP BY ALL
HAVING sum(copies) > 1
