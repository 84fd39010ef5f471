-- uses: export_members
WITH filled AS (
    SELECT
        id, account_id,
        map_from_entries([
            (name, trade ->> name) FOR name IN json_keys(trade)
            IF (trade -> name)::VARCHAR NOT IN ('""', 'false', '0', '0.0')
        ]) AS m
    FROM export_members
    QUALIFY count(DISTINCT id) OVER (PARTITION BY account_id) = count(*) OVER (PARTITION BY account_id)
)
SELECT
    id, account_id, m['transaction_code'] AS transaction_code,
    nullif(regexp_replace(m['asset'], ':.+', '', 's'), '') AS asset, m['assetname'] AS assetname,
    try_strptime(m['date'], '%Y-%m-%d %H:%M:%S')::DATE AS trade_date,
    try_cast(m['price'] AS DECIMAL(18, 6)) AS price,
    nullif(regexp_replace(m['ticker'], ':.+', '', 's'), '') AS ticker,
    try_cast(m['quantity'] AS DECIMAL(18, 6)) AS quantity, try_cast(m['fee'] AS DECIMAL(18, 6)) AS fee,
    try_cast(m['nkd'] AS DECIMAL(18, 6)) AS nkd, try_cast(m['nominal'] AS DECIMAL(18, 6)) AS nominal,
    coalesce(m['note'], '-') AS note, m['currency'] AS currency, m['type'] AS trade_type, m['operation'] AS operation
FROM filled
