-- Each trade of each account's newest export as JSON, with its id if that is a whole number.
WITH newest AS (
    SELECT DISTINCT ON (account_id) account_id, try_cast(body AS JSON) -> 'transactions' AS transactions
    FROM trade_exports
    ORDER BY account_id, fetched_at DESC, export_id DESC
), members AS (
    SELECT
        account_id,
        unnest(CASE json_type(transactions)
            WHEN 'ARRAY' THEN json_extract(transactions, '$[*]')
            WHEN 'OBJECT' THEN json_extract(transactions, '$.*')
        END) AS trade
    FROM newest
)
SELECT *, try_cast(regexp_extract(trade ->> 'id', '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS id FROM members
