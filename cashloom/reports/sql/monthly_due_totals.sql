-- Receivables and payables by due month, with each year's running net.
-- uses: installment_rows
SELECT empresa_id, make_date(year(data_vencimento), mes, 1) AS month_start,
    coalesce(sum(total) FILTER (tipo_evento = 'RECEITA' AND month(data_vencimento) = mes), 0) AS entradas,
    coalesce(sum(total) FILTER (tipo_evento = 'DESPESA' AND month(data_vencimento) = mes), 0) AS saidas,
    coalesce(sum(signed) FILTER (month(data_vencimento) <= mes), 0) AS saldo_acumulado
FROM (
    SELECT *, if(tipo_evento = 'RECEITA', total, -total) AS signed, unnest(range(1, 13)) AS mes
    FROM installment_rows
    WHERE data_vencimento IS NOT NULL
)
GROUP BY ALL
