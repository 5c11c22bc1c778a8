-- Recurring revenue, clients, ticket and non-recurring revenue of each month.
SELECT empresa_id, month_start, coalesce(sold, 0) AS mrr, 12 * mrr AS arr,
    coalesce(clients, 0) AS n_clientes, if(n_clientes > 0, mrr::DOUBLE / n_clientes, 0) AS ticket_medio,
    greatest(coalesce(accrued, 0) - mrr, 0) AS nao_recorrente
FROM (
    SELECT empresa_id, date_trunc('month', data)::DATE AS month_start, sum(total) AS sold,
        count(DISTINCT cliente_nome) AS clients
    FROM vendas WHERE data IS NOT NULL GROUP BY ALL
) FULL JOIN (
    SELECT empresa_id, date_trunc('month', data_competencia)::DATE AS month_start, sum(total) AS accrued
    FROM contas_receber WHERE data_competencia IS NOT NULL GROUP BY ALL
) USING (empresa_id, month_start)
