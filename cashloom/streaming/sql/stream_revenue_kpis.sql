-- The recurring revenue, clients and average ticket of each month with a sale.
SELECT empresa_id, date_trunc('month', data)::DATE AS month_start, coalesce(sum(total), 0) AS mrr,
    count(DISTINCT cliente_nome) AS n_clientes, if(n_clientes > 0, mrr::DOUBLE / n_clientes, 0) AS ticket_medio
FROM vendas
WHERE data IS NOT NULL
GROUP BY 1, 2
