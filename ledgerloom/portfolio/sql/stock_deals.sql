SELECT
    id, account_id, ticker, currency, trade_date, operation, quantity, price::DOUBLE AS price,
    coalesce(fee, 0)::DOUBLE AS fee,
    row_number() OVER (PARTITION BY account_id, ticker, currency ORDER BY trade_date, id) AS deal_no
FROM trades
WHERE trade_type = 'S' AND operation IN ('BUY', 'SELL') AND quantity > 0 AND ticker <> 'MONEY'
    AND trade_date IS NOT NULL AND price IS NOT NULL AND currency IS NOT NULL
