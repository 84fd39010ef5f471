-- uses: weighted_holdings
SELECT account_id, ticker, original_currency, currency, current_value, share FROM weighted_holdings
