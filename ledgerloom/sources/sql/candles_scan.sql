WITH newest AS (
    SELECT DISTINCT ON (request_key, range_start) request_key, try_cast(body AS JSON) AS response
    FROM broker_responses
    WHERE kind = 'candles'
    ORDER BY request_key, range_start, fetched_at DESC, response_id DESC
)
SELECT
    request_key AS figi,
    try_cast(candle ->> 'o' AS DECIMAL(18, 6)) AS o, try_cast(candle ->> 'c' AS DECIMAL(18, 6)) AS c,
    try_cast(candle ->> 'h' AS DECIMAL(18, 6)) AS h, try_cast(candle ->> 'l' AS DECIMAL(18, 6)) AS l,
    try_cast(candle ->> 'v' AS BIGINT) AS v,
    try_cast(candle ->> 'time' AS TIMESTAMPTZ) AS candle_time, candle ->> 'interval' AS candle_interval
FROM (SELECT request_key, unnest(json_extract(response, '$.candles[*]')) AS candle FROM newest)
