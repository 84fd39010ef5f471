-- uses: debits
SELECT
    *,
    bonuses / spent AS reward_rate,
    row_number() OVER (
        PARTITION BY account_id, payment_currency, category ORDER BY round(reward_rate, 14) DESC, spent DESC, card
    ) = 1 AS is_best
FROM (
    SELECT
        account_id, payment_currency, category, card, sum(amount)::DECIMAL(28, 6) AS spent,
        sum(coalesce(cashback, 0))::DECIMAL(28, 6) AS cashback, sum(coalesce(bonuses, 0))::DECIMAL(28, 6) AS bonuses
    FROM debits
    WHERE card IS NOT NULL AND payment_currency IS NOT NULL
    GROUP BY ALL
)
