-- Payments with one day and one signed amount.
SELECT empresa_id, id, id_parcela, side AS tipo_evento_financeiro,
    TRY_CAST(regexp_extract(day_text, '^\d{4}-\d\d-\d\d') AS DATE) AS data_pagamento,
    coalesce(TRY_CAST(regexp_extract(gross_text, '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)), 0) AS valor_baixa,
    if(side = 'DESPESA', -valor_baixa, valor_baixa) AS valor_baixa_sinal,
    valor_composicao_valor_liquido AS valor_liquido
FROM (
    SELECT *,
        coalesce(upper(tipo_evento_financeiro), 'NONE') AS side,
        coalesce(data_pagamento, data_baixa, data_recebimento, data_liquidacao,
            baixa_data_pagamento, baixa_data_baixa) AS day_text,
        coalesce(valor_composicao_valor_bruto, valor_bruto, valor) AS gross_text
    FROM baixas
)
