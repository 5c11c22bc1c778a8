-- The billing history of each contract id with a dated sale.
SELECT empresa_id, id_contrato, count(*) AS sale_count, min(data) AS first_sale, max(data) AS last_sale,
    (date_diff('month', min(data), max(data)) + 1)::INT AS months,
    first(amount ORDER BY data DESC, id DESC, amount DESC) AS last_amount,
    (100 * sum(amount) FILTER (months_before_last < 3))::HUGEINT AS recent_cents,
    (sign(recent_cents) * ((2 * abs(recent_cents) + least(3, months)) // (2 * least(3, months))) * 0.01)
        ::DECIMAL(38,2) AS recent_mean
FROM (
    SELECT *, coalesce(total, 0) AS amount,
        date_diff('month', data, max(data) OVER (PARTITION BY empresa_id, id_contrato)) AS months_before_last
    FROM vendas
    WHERE id_contrato IS NOT NULL AND data IS NOT NULL
)
GROUP BY empresa_id, id_contrato
