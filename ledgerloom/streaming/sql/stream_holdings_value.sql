-- uses: utc_candles
WITH positions AS (
    SELECT account_id, ticker, sum(if(operation = 'BUY', quantity, -quantity))::DECIMAL(28, 6) AS quantity
    FROM trades
    WHERE operation || ' ' || trade_type IN ('BUY S', 'BUY B', 'SELL S')
        AND trade_date <= DATE '2024-12-31' AND quantity IS NOT NULL AND ticker <> 'MONEY'
    GROUP BY ALL
), closes AS (
    SELECT DISTINCT ON (ticker) ticker, c AS close_price, candle_time
    FROM utc_candles
    ORDER BY ticker, candle_time DESC, c DESC
)
SELECT account_id, ticker, quantity, close_price, candle_time, quantity::DOUBLE * close_price AS market_value
FROM positions LEFT JOIN closes USING (ticker)
