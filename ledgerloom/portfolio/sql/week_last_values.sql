-- uses: position_valuation
SELECT
    account_id, ticker, original_currency, currency, value_date - (isodow(value_date) - 1)::INT AS wdate, value_date,
    quantity, spent, fees, got, divs, current_price, current_value, outcome, income, total,
    max(visible) OVER (PARTITION BY account_id, ticker, original_currency, currency, wdate) AS visible_in_week
FROM position_valuation
QUALIFY isodow(value_date) = 7 OR value_date = DATE '2024-12-31'
