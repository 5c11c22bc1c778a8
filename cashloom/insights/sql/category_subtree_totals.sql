-- Yearly revenue and expense rolled up the category hierarchy.
-- uses: category_walks, installment_shares
SELECT s.empresa_id, reached AS categoria_id, ano,
    coalesce(sum(valor) FILTER (tipo_evento = 'RECEITA'), 0) AS receitas,
    coalesce(sum(valor) FILTER (tipo_evento = 'DESPESA'), 0) AS despesas
FROM installment_shares s JOIN category_walks w ON w.empresa_id = s.empresa_id AND w.id = s.categoria_id
WHERE ano IS NOT NULL
GROUP BY 1, 2, 3
