-- uses: trades_normalize
WITH emptied AS (
    SELECT account_id
    FROM (SELECT DISTINCT ON (account_id) * FROM trade_exports ORDER BY account_id, fetched_at DESC, export_id DESC)
    WHERE (try_cast(body AS JSON) -> 'transactions')::VARCHAR IN ('[]', '{}')
), stored AS (
    FROM trades WHERE account_id IN (SELECT account_id FROM trades_normalize UNION FROM emptied)
), fields AS (
    FROM (SELECT 'stored' AS side, COLUMNS(*)::VARCHAR FROM stored
          UNION ALL SELECT 'exported', COLUMNS(*)::VARCHAR FROM trades_normalize)
    UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE (side, id, account_id))))
), differences AS (
    SELECT account_id::BIGINT AS account_id, id::BIGINT AS id, name, list(side) AS sides
    FROM fields
    GROUP BY account_id, id, name
    HAVING count(*) = 1 OR count(DISTINCT [content]) = 2
)
SELECT
    account_id, id,
    CASE sides WHEN ['exported'] THEN 'insert' WHEN ['stored'] THEN 'delete' ELSE 'update' END AS change_kind,
    string_agg(name, ',' ORDER BY list_position([
        'transaction_code', 'asset', 'assetname', 'trade_date', 'price', 'ticker', 'quantity',
        'fee', 'nkd', 'nominal', 'note', 'currency', 'trade_type', 'operation'
    ], name)) FILTER (len(sides) = 2) AS changed_columns
FROM differences
GROUP BY ALL
