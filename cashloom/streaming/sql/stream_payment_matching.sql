-- How far each receivable is settled by its distinct payments.
-- uses: stream_installment_upsert
SELECT r.empresa_id, r.id, coalesce(r.total, 0) AS total, count(id_parcela) AS payment_count,
    coalesce(sum(TRY_CAST(regexp_extract(gross_text, '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2))), 0) AS received,
    max(TRY_CAST(regexp_extract(day_text, '^\d{4}-\d\d-\d\d') AS DATE)) AS last_payment,
    CASE WHEN payment_count = 0 THEN 'open' WHEN received >= coalesce(r.total, 0) THEN 'settled' ELSE 'partial' END
        AS settlement
FROM stream_installment_upsert r
LEFT JOIN (
    SELECT DISTINCT *,
        coalesce(data_pagamento, data_baixa, data_recebimento, data_liquidacao,
            baixa_data_pagamento, baixa_data_baixa) AS day_text,
        coalesce(valor_composicao_valor_bruto, valor_bruto, valor) AS gross_text
    FROM baixas
) p ON p.empresa_id = r.empresa_id AND p.id_parcela = r.id
WHERE tipo_evento = 'RECEITA'
GROUP BY r.empresa_id, r.id, r.total
