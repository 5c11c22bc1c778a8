-- Every day between the earliest and the latest date in the books.
-- uses: installment_rows, payment_fact
SELECT data, year(data)::INT AS ano, month(data)::INT AS mes, strftime(data, '%Y-%m') AS ano_mes,
    quarter(data)::INT AS trimestre, week(data)::INT AS semana_ano, day(data)::INT AS dia,
    dayname(data) AS dia_semana
FROM (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS data
    FROM (
        SELECT unnest([data_vencimento, data_competencia, data_pagamento]) AS seen FROM installment_rows
        UNION ALL
        SELECT data_pagamento FROM payment_fact
    )
)
