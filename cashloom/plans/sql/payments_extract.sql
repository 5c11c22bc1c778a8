-- The payments of each run's paid, recent installments.
-- uses: landed_items, followed_up_installments
SELECT empresa_id, data_execucao, parametro AS id_parcela, item->>'id' AS id,
    coalesce(upper(item->>'tipo_evento_financeiro'), 'NONE') AS tipo_evento_financeiro,
    TRY_CAST(regexp_extract(paid_text, '^\d{4}-\d\d-\d\d') AS DATE) AS data_pagamento,
    coalesce(TRY_CAST(regexp_extract(gross_text, '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)), 0) AS valor_baixa,
    TRY_CAST(regexp_extract(net_text, '^ *-?\d{1,16}(\.\d+)? *$') AS DECIMAL(18,2)) AS valor_liquido
FROM (
    SELECT *,
        coalesce(item->>'data_pagamento', item->>'data_baixa', item->>'data_recebimento',
            item->>'data_liquidacao', item->>'$.baixa.data_pagamento', item->>'$.baixa.data_baixa') AS paid_text,
        coalesce(item->>'$.valor_composicao.valor_bruto', item->>'valor_bruto', item->>'valor') AS gross_text,
        item->>'$.valor_composicao.valor_liquido' AS net_text
    FROM landed_items JOIN followed_up_installments USING (empresa_id, data_execucao, parametro)
    WHERE recurso = 'baixas' AND is_candidate
)
