-- uses: debits
SELECT *, (refund_time::DATE - purchase_time::DATE)::INT AS days_between
FROM (
    SELECT
        account_id, category, description, payment_currency, payment_amount AS amount, operation_time AS refund_time,
        (
            SELECT max(d.operation_time)
            FROM debits d
            WHERE d.account_id = c.account_id AND d.category = c.category AND d.description = c.description
                AND d.payment_currency = c.payment_currency AND d.amount = c.payment_amount
                AND d.operation_time < c.operation_time AND d.operation_time >= c.operation_time - INTERVAL 60 DAY
        ) AS purchase_time
    FROM bank_operations c
    WHERE payment_amount > 0 AND status <> 'FAILED'
)
WHERE purchase_time IS NOT NULL
