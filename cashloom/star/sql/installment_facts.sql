-- Installments with their gathered and signed amounts and the overdue flag.
-- uses: installment_rows
SELECT *,
    TRY_CAST(regexp_extract(gross_text, '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS valor_documento,
    TRY_CAST(regexp_extract(discount_text, '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS valor_desconto,
    TRY_CAST(regexp_extract(interest_text, '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS valor_juros,
    TRY_CAST(regexp_extract(fine_text, '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS valor_multa,
    TRY_CAST(regexp_extract(paid_text, '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS valor_pago_total,
    coalesce(if(tipo_evento = 'DESPESA', -valor_documento, valor_documento), 0) AS valor_documento_sinal,
    coalesce(if(tipo_evento = 'DESPESA', -valor_pago_total, valor_pago_total), 0) AS valor_pago_sinal,
    data_vencimento IS NOT NULL AND data_vencimento < DATE '2026-06-15'
        AND status_normalizado NOT IN ('PAGO', 'RECEBIDO', 'QUITADO') AS esta_vencido
FROM (
    SELECT *,
        coalesce(valor_composicao_valor_bruto, valor_bruto, valor, valor_original, valor_previsto) AS gross_text,
        coalesce(valor_composicao_desconto, desconto) AS discount_text,
        coalesce(valor_composicao_juros, juros) AS interest_text,
        coalesce(valor_composicao_multa, multa) AS fine_text,
        coalesce(valor_pago, baixas_valor_composicao_valor_bruto) AS paid_text
    FROM installment_rows
)
