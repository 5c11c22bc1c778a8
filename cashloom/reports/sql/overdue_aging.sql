-- Overdue amounts by client or supplier and by age.
-- uses: installment_rows
SELECT empresa_id, tipo_evento, coalesce(cliente_id, fornecedor_id, '') AS party_id,
    count(*) AS installments, min(data_vencimento) AS oldest_due,
    coalesce(sum(nao_pago) FILTER (days_late BETWEEN 1 AND 30), 0) AS days_1_30,
    coalesce(sum(nao_pago) FILTER (days_late BETWEEN 31 AND 60), 0) AS days_31_60,
    coalesce(sum(nao_pago) FILTER (days_late BETWEEN 61 AND 90), 0) AS days_61_90,
    coalesce(sum(nao_pago) FILTER (days_late > 90), 0) AS days_over_90,
    sum(nao_pago) AS overdue
FROM (SELECT *, DATE '2026-06-15' - data_vencimento AS days_late FROM installment_rows)
WHERE days_late > 0 AND status_normalizado <> 'ACQUITTED' AND nao_pago <> 0
GROUP BY ALL
