-- uses: reporting_series, date_spine
SELECT account_id, ticker, original_currency, currency, value_date
FROM reporting_series JOIN date_spine USING (account_id)
