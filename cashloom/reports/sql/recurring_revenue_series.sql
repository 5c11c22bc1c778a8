-- The twelve labelled months of each year with a sale.
SELECT empresa_id, ano, mes,
    ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'][mes] || ' ' || ano
        AS month_label,
    coalesce(sum(total) FILTER (month(data) = mes), 0) AS mrr
FROM (SELECT *, year(data)::INT AS ano, unnest(range(1, 13))::INT AS mes FROM vendas WHERE data IS NOT NULL)
GROUP BY ALL
