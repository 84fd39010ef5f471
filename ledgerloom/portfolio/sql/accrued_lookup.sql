-- uses: priced_positions
SELECT account_id, ticker, original_currency, currency, value_date, current_price, nkd FROM priced_positions
