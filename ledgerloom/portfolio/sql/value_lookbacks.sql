-- uses: position_valuation
SELECT
    account_id, ticker, original_currency, currency, value_date, quantity, current_value, outcome, total, visible,
    lag(current_value, 1) OVER days AS value_1_day,
    lag(current_value, 7) OVER days AS value_1_week,
    lag(current_value, 31) OVER days AS value_1_month
FROM position_valuation
WINDOW days AS (PARTITION BY account_id, ticker, original_currency, currency ORDER BY value_date)
QUALIFY value_date = DATE '2024-12-31'
