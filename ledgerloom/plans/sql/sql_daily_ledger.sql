-- uses: bank_categorize, cash_effects, conversion_factors
WITH movements AS (
    SELECT account_id, operation_time AS moved_at, payment_currency AS own, payment_amount AS amount, true AS is_card
    FROM bank_categorize
    WHERE verdict IN ('income', 'outcome')
    UNION ALL
    SELECT account_id, trade_date + TIME '23:59:59', currency, effect, false FROM cash_effects
), converted AS (
    SELECT *, amount * CASE own WHEN currency THEN 1 ELSE factor END AS worth
    FROM (FROM movements ASOF LEFT JOIN conversion_factors ON own = source AND moved_at >= utc_time)
    CROSS JOIN (VALUES ('RUB'), ('USD')) AS reported(currency)
    WHERE moved_at IS NOT NULL AND amount IS NOT NULL
), days AS (
    SELECT
        account_id, moved_at::DATE AS entry_date, currency,
        coalesce(sum(worth) FILTER (is_card), 0) AS card_amount,
        coalesce(sum(worth) FILTER (NOT is_card), 0) AS broker_amount,
        count(*) AS movement_count, count(*) - count(worth) AS unconverted_count
    FROM converted
    GROUP BY ALL
)
SELECT *, sum(card_amount + broker_amount) OVER (PARTITION BY account_id, currency ORDER BY entry_date) AS running_total
FROM days
