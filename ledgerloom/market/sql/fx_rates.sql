SELECT candle_time AS rate_time, 'USD/RUB' AS rate, c AS rate_value
FROM prices
WHERE ticker = 'USD000UTSTOM'
