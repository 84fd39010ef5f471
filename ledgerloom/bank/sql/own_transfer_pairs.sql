WITH legs AS (
    SELECT
        account_id, payment_currency, operation_time::DATE AS transfer_date, abs(payment_amount) AS amount,
        (row_number() OVER (
            PARTITION BY account_id, payment_currency, transfer_date, payment_amount ORDER BY operation_time
        ))::INT AS pair_no,
        payment_amount, operation_time
    FROM bank_operations JOIN bank_mapping USING (category, description)
    WHERE custom_category_group = 'Перевод между счетами' AND status <> 'FAILED'
        AND operation_time IS NOT NULL AND payment_currency IS NOT NULL
)
SELECT
    account_id, payment_currency, transfer_date, amount, pair_no,
    sent.operation_time AS sent_at, received.operation_time AS received_at
FROM (FROM legs WHERE payment_amount < 0) sent
FULL JOIN (FROM legs WHERE payment_amount > 0) received
    USING (account_id, payment_currency, transfer_date, amount, pair_no)
