-- Each company's balance and last payment day, with their display texts.
-- uses: company_balances
SELECT empresa_id, saldo_atual,
    if(saldo_atual < 0, '-', '') || replace(format('{:,}', (hundredths // 100)::BIGINT), ',', '.')
        || ',' || lpad((hundredths % 100)::VARCHAR, 2, '0')
        || CASE unit WHEN 1000000 THEN ' Mi' WHEN 1000 THEN ' Mil' ELSE '' END AS saldo_label,
    last_payment, strftime(last_payment, '%d/%m/%Y') AS last_payment_label
FROM (
    SELECT *,
        CASE WHEN abs(saldo_atual) >= 1000000 THEN 1000000 WHEN abs(saldo_atual) >= 1000 THEN 1000 ELSE 1 END
            AS unit,
        ((abs(saldo_atual) * 200)::HUGEINT + unit) // (2 * unit) AS hundredths
    FROM company_balances
)
