-- Each category with its statement place and a filled-in entry code.
-- uses: statement_tree_flatten
SELECT c.empresa_id, id, nome, dre_grupo, dre_subgrupo,
    coalesce(
        entrada_dre,
        if(dre_subgrupo IS NULL, NULL, min(entrada_dre) OVER (PARTITION BY c.empresa_id, dre_subgrupo)),
        CASE dre_subgrupo
            WHEN 'Impostos Sobre Vendas' THEN 'DEDUCOES_RECEITA_BRUTA'
            WHEN 'Descontos Incondicionais' THEN 'DEDUCOES_RECEITA_BRUTA'
            WHEN 'Receitas e Rendimentos Financeiros' THEN 'RECEITAS_RENDIMENTOS_FINANCEIROS'
            WHEN 'Despesas Financeiras' THEN 'DESPESAS_FINANCEIRAS'
            WHEN 'Outras Despesas Não Operacionais' THEN 'OUTRAS_DESPESAS_NAO_OPERACIONAIS'
            WHEN 'Impostos sobre Resultado' THEN 'IMPOSTOS_SOBRE_RESULTADO'
            WHEN 'Atividades de Investimento (Saídas) – Imobilizado' THEN 'ATIVIDADES_DE_INVESTIMENTO'
            WHEN 'Atividades de Financiamento (Entradas)' THEN 'ATIVIDADES_DE_FINANCIAMENTO'
            WHEN 'Atividades de Financiamento (Saídas) - Empréstimos' THEN 'ATIVIDADES_DE_FINANCIAMENTO'
            WHEN 'Atividades de Financiamento (Saídas) - Parcelamentos' THEN 'ATIVIDADES_DE_FINANCIAMENTO'
        END
    ) AS entrada_dre
FROM categorias c
LEFT JOIN statement_tree_flatten t ON t.empresa_id = c.empresa_id AND t.categoria_id = c.id
