-- Each payment with every row of its installment, or once without one.
-- uses: payment_fact, installment_rows
SELECT p.*, i.tipo_evento AS tipo_evento_origem, i.descricao AS descricao_origem,
    i.status AS status_origem,
    i.data_vencimento AS data_vencimento_origem, i.data_competencia AS data_competencia_origem,
    i.cliente_id AS cliente_id_origem, i.cliente_nome AS cliente_nome_origem,
    i.fornecedor_id AS fornecedor_id_origem, i.fornecedor_nome AS fornecedor_nome_origem,
    i.categoria_id, i.categoria_nome, i.quantidade_categorias,
    i.centro_custo_id, i.centro_custo_nome, i.quantidade_centros_custo,
    i.categorias, i.centros_de_custo
FROM payment_fact p
LEFT JOIN (
    SELECT *,
        [e.id FOR e IN categorias IF e.id IS NOT NULL][1] AS categoria_id,
        [e.nome FOR e IN categorias IF e.nome IS NOT NULL][1] AS categoria_nome,
        coalesce(list_count(categorias), 0)::INT AS quantidade_categorias,
        [e.id FOR e IN centros_de_custo IF e.id IS NOT NULL][1] AS centro_custo_id,
        [e.nome FOR e IN centros_de_custo IF e.nome IS NOT NULL][1] AS centro_custo_nome,
        coalesce(list_count(centros_de_custo), 0)::INT AS quantidade_centros_custo
    FROM installment_rows
) i ON i.empresa_id = p.empresa_id AND i.id = p.id_parcela
