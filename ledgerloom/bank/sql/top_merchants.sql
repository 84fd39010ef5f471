-- uses: bank_outcome
SELECT
    account_id, payment_currency,
    (row_number() OVER (wallet ORDER BY spent DESC, category, description))::INT AS merchant_rank,
    category, description, spent, operation_count, spent / sum(spent) OVER wallet AS spent_share
FROM (
    SELECT
        account_id, payment_currency, category, description,
        sum(-payment_amount)::DECIMAL(28, 6) AS spent, count(*) AS operation_count
    FROM bank_outcome
    GROUP BY ALL
)
WINDOW wallet AS (PARTITION BY account_id, payment_currency)
QUALIFY merchant_rank <= 10
