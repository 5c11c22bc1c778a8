-- The median and tail of payment delays, by company and side.
-- uses: payment_with_origin
SELECT empresa_id, tipo_evento, len(delays) AS payment_count,
    delays[(50 * payment_count + 99) // 100] AS p50,
    delays[(90 * payment_count + 99) // 100] AS p90,
    delays[(99 * payment_count + 99) // 100] AS p99
FROM (
    SELECT empresa_id, tipo_evento_origem AS tipo_evento,
        list_sort(list((data_pagamento - data_vencimento_origem)::INT)) AS delays
    FROM payment_with_origin
    WHERE data_pagamento IS NOT NULL AND data_vencimento_origem IS NOT NULL
    GROUP BY ALL
)
