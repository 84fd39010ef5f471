-- uses: bank_categorize
WITH backlog AS (
    SELECT
        o.category, o.description, m.category IS NOT NULL AS in_dictionary,
        count(*) AS operation_count, count(DISTINCT account_id) AS account_count,
        coalesce(sum(abs(payment_amount)) FILTER (payment_currency = 'RUB'), 0)::DECIMAL(28, 6) AS hidden_rub
    FROM bank_categorize o LEFT JOIN bank_mapping m ON m.category = o.category AND m.description = o.description
    WHERE verdict = 'unlabelled' AND o.description IS NOT NULL
    GROUP BY ALL
)
SELECT
    *, row_number() OVER ranking AS backlog_rank,
    sum(hidden_rub) OVER ranking / nullif(sum(hidden_rub) OVER (), 0) AS covered_share
FROM backlog
WINDOW ranking AS (ORDER BY hidden_rub DESC, category, description)
