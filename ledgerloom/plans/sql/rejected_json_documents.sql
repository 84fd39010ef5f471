-- The exports and broker responses among document_rejects.
WITH exports AS (
    SELECT DISTINCT ON (account_id)
        export_id, try_cast(body AS JSON) -> 'transactions' AS member,
        CASE json_type(member) WHEN 'ARRAY' THEN member -> '$[*]' WHEN 'OBJECT' THEN member -> '$.*' END AS items
    FROM trade_exports
    ORDER BY account_id, fetched_at DESC, export_id DESC
), responses AS (
    SELECT DISTINCT ON (kind, request_key, range_start) response_id, kind, try_cast(body AS JSON) AS response
    FROM broker_responses
    ORDER BY kind, request_key, range_start, fetched_at DESC, response_id DESC
)
SELECT 'trade_exports' AS source_table, export_id AS document_id
FROM exports
WHERE items IS NULL OR list_unique([try_cast(item ->> 'id' AS BIGINT) FOR item IN items]) < len(items)
UNION ALL
SELECT 'broker_responses', response_id
FROM responses
WHERE json_type(response, if(kind = 'search', 'instruments', 'candles')) IS DISTINCT FROM 'ARRAY'
