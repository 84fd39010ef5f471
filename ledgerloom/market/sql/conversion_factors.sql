-- uses: utc_candles
-- What to multiply by to get from one currency to another, from each instant on.
WITH dollar AS (
    SELECT utc_time, max(c)::DOUBLE AS roubles FROM utc_candles WHERE ticker = 'USD000UTSTOM' GROUP BY utc_time
)
SELECT 'USD' AS source, 'RUB' AS target, utc_time, roubles AS factor FROM dollar
UNION ALL
SELECT 'RUB', 'USD', utc_time, 1 / nullif(roubles, 0) FROM dollar
