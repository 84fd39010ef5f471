-- The candles that have a time, with that time on a UTC clock and its day.
SELECT *, make_timestamp(epoch_us(candle_time)) AS utc_time, utc_time::DATE AS candle_date
FROM prices
WHERE candle_time IS NOT NULL
