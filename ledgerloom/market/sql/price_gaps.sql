-- uses: utc_candles
WITH quoted AS (
    SELECT ticker, candle_date AS day FROM utc_candles WHERE c > 0
), missing AS (
    SELECT ticker, unnest(generate_series(min(day), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM quoted
    GROUP BY ticker
    EXCEPT
    SELECT * FROM quoted
)
SELECT
    ticker, min(day) AS gap_start, max(day) AS gap_end,
    count(*) FILTER (isodow(day) <= 5)::INT AS missing_weekdays,
    max(day) = DATE '2024-12-31' AS is_open
FROM (SELECT *, day - (row_number() OVER (PARTITION BY ticker ORDER BY day))::INT AS island FROM missing)
GROUP BY ticker, island
HAVING missing_weekdays >= 3
