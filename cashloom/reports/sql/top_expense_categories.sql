-- The ten category names with most payables due in each month.
-- uses: installment_rows
SELECT empresa_id, month_start,
    (row_number() OVER (PARTITION BY empresa_id, month_start ORDER BY round(valor, 6) DESC, categoria))::INT
        AS place,
    categoria, valor,
    if(expense > 0, 100 * valor / expense::DOUBLE, 0) AS pct_despesa,
    if(revenue > 0, 100 * valor / revenue::DOUBLE, 0) AS pct_receita
FROM (
    SELECT empresa_id, date_trunc('month', data_vencimento)::DATE AS month_start, categoria, sum(part) AS valor
    FROM (
        SELECT *, unnest(if(len(names) > 0, names, ['(Sem categoria)'])) AS categoria,
            coalesce(total, 0)::DOUBLE / greatest(len(names), 1) AS part
        FROM (SELECT *, [e.nome FOR e IN categorias IF e.nome <> ''] AS names FROM contas_pagar)
    )
    GROUP BY 1, 2, 3
) JOIN (
    SELECT empresa_id, date_trunc('month', data_vencimento)::DATE AS month_start,
        sum(total) FILTER (tipo_evento = 'RECEITA') AS revenue,
        sum(total) FILTER (tipo_evento = 'DESPESA') AS expense
    FROM installment_rows GROUP BY ALL
) USING (empresa_id, month_start)
QUALIFY place <= 10
