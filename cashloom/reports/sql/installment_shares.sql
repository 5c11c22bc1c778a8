-- Each installment's equal shares, with its dates and centres and each category's statement place.
-- uses: installment_rows, category_dim
SELECT *
FROM (
    SELECT empresa_id, tipo_evento, id, data_vencimento, year(data_competencia)::INT AS ano, centros_de_custo,
        categorias,
        unnest(if(len(ids) > 0, ids, [NULL])) AS categoria_id,
        coalesce(total, 0)::DOUBLE / greatest(len(ids), 1) AS valor
    FROM (SELECT *, [e.id FOR e IN categorias IF e.id <> ''] AS ids FROM installment_rows)
) LEFT JOIN (
    SELECT empresa_id, id AS categoria_id, dre_grupo, dre_subgrupo, min(entrada_dre) AS entrada_dre
    FROM category_dim GROUP BY 1, 2, 3, 4
) USING (empresa_id, categoria_id)
