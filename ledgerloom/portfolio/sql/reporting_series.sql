WITH targets AS (
    SELECT account_id, ticker, currency, unnest([NULL, 'RUB', 'USD']) AS target FROM trades WHERE ticker <> 'MONEY'
), series AS (
    SELECT DISTINCT account_id, ticker, min(currency) AS original_currency, coalesce(target, min(currency)) AS currency
    FROM targets
    WHERE target IS NULL OR currency <> target
    GROUP BY account_id, ticker, target
)
SELECT *, ticker || ' ' || currency AS ticker_full FROM series
