-- uses: reporting_series
SELECT s.account_id, s.ticker, id, trade_date, trade_type, operation, original_currency, s.currency, ticker_full
FROM trades t JOIN reporting_series s ON s.account_id = t.account_id AND s.ticker IN (t.ticker, t.asset)
