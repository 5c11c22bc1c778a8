-- The five clients with most receivables due in each month.
SELECT empresa_id, month_start, (row_number() OVER (due ORDER BY valor DESC, cliente))::INT AS place,
    cliente, valor,
    if(sum(valor) OVER due > 0, 100 * valor::DOUBLE / (sum(valor) OVER due)::DOUBLE, 0) AS pct_cr
FROM (
    SELECT empresa_id, date_trunc('month', data_vencimento)::DATE AS month_start,
        CASE WHEN cliente_nome <> '' THEN cliente_nome WHEN cliente_id <> '' THEN cliente_id
            ELSE '(Sem cliente)' END AS cliente,
        coalesce(sum(total), 0) AS valor
    FROM contas_receber WHERE data_vencimento IS NOT NULL GROUP BY ALL
)
WINDOW due AS (PARTITION BY empresa_id, month_start)
QUALIFY place <= 5
