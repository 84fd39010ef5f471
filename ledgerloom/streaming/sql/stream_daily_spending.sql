-- uses: bank_outcome
SELECT
    account_id, operation_time::DATE AS spend_date, custom_category_group, payment_currency,
    sum(-payment_amount)::DECIMAL(28, 6) AS spent, count(*) AS operation_count,
    max(abs(payment_amount)) AS largest_payment
FROM bank_outcome
WHERE operation_time IS NOT NULL
GROUP BY ALL
