-- uses: ticker_start_dates
SELECT
    *,
    (
        SELECT try_cast(body AS JSON) ->> '$.instruments[0].figi'
        FROM broker_responses
        WHERE kind = 'search' AND request_key = ticker
        ORDER BY fetched_at DESC, response_id DESC
        LIMIT 1
    ) AS figi
FROM ticker_start_dates
