-- Followed-up installments whose paid amount disagrees with their payments.
-- uses: payment_candidates, recent_installments, payment_fact
SELECT *, payments_total - pago AS difference,
    CASE WHEN payment_count = 0 THEN 'no_payment' WHEN difference > 0 THEN 'over' ELSE 'under' END AS finding
FROM (
    SELECT empresa_id, id_parcela, r.tipo_evento_financeiro, coalesce(pago, 0) AS pago,
        count(valor_baixa) AS payment_count, coalesce(sum(valor_baixa), 0) AS payments_total
    FROM recent_installments r
    SEMI JOIN payment_candidates USING (empresa_id, id_parcela)
    LEFT JOIN payment_fact USING (empresa_id, id_parcela)
    GROUP BY 1, 2, 3, 4
)
WHERE payment_count = 0 OR payments_total <> pago
