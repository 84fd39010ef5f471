-- uses: weighted_holdings
SELECT
    account_id, ticker, original_currency, currency,
    quantity, current_value, total, total_p, share,
    diff_1_day, diff_1_day_p, diff_1_week, diff_1_week_p, diff_1_month, diff_1_month_p
FROM weighted_holdings
WHERE visible
