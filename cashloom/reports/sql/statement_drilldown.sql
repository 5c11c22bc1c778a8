-- Yearly revenue and expense at four depths of the statement tree.
-- uses: installment_shares
SELECT empresa_id, ano, depth,
    if(depth >= 1, dre_grupo, NULL) AS dre_grupo,
    if(depth >= 2, dre_subgrupo, NULL) AS dre_subgrupo,
    if(depth >= 3, categoria_id, NULL) AS categoria_id,
    coalesce(sum(valor) FILTER (tipo_evento = 'RECEITA'), 0) AS receitas,
    coalesce(sum(valor) FILTER (tipo_evento = 'DESPESA'), 0) AS despesas
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM installment_shares WHERE ano IS NOT NULL)
GROUP BY 1, 2, 3, 4, 5, 6
