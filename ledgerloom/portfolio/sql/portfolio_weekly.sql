-- uses: week_last_values
SELECT
    account_id, value_date, wdate, ticker, original_currency, currency, ticker || ' ' || currency AS ticker_full,
    quantity, spent, fees, got, divs, current_price, current_value, outcome, income, total
FROM week_last_values
WHERE visible_in_week
