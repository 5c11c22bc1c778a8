-- The daily cash series with each month's extras spread over its future days, day after day.
-- uses: daily_cash_series, scenario_report, balance_anchors
WITH RECURSIVE days AS (
    SELECT d.empresa_id, data, saldo::DOUBLE AS saldo, month_anchor::DOUBLE AS month_anchor,
        data > DATE '2026-06-15' AND (extra_ent > 0 OR extra_sai > 0) AS changed,
        last_day(data) - greatest(DATE '2026-06-15', s.month_start - 1) AS days_ahead,
        d.entradas::DOUBLE + if(changed, extra_ent::DOUBLE / days_ahead, 0) AS money_in,
        d.saidas::DOUBLE + if(changed, extra_sai::DOUBLE / days_ahead, 0) AS money_out
    FROM daily_cash_series d
    JOIN scenario_report s ON s.empresa_id = d.empresa_id AND s.month_start = date_trunc('month', data)::DATE
    JOIN balance_anchors a ON a.empresa_id = d.empresa_id AND a.month_start = s.month_start
), line AS (
    SELECT empresa_id, data, money_in AS entradas, money_out AS saidas,
        if(changed, month_anchor + money_in - money_out, saldo) AS saldo
    FROM days WHERE day(data) = 1
    UNION ALL
    SELECT d.empresa_id, d.data, money_in, money_out, if(changed, line.saldo + money_in - money_out, d.saldo)
    FROM line JOIN days d ON d.empresa_id = line.empresa_id AND d.data = line.data + 1 AND day(d.data) > 1
)
SELECT * FROM line
