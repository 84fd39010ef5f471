WITH totals AS (
    SELECT account_id, order_id, min(order_date) AS order_date, sum(total)::DECIMAL(28, 6) AS order_total
    FROM receipt_lines
    GROUP BY ALL
)
SELECT
    totals.*, count(operation_time) AS candidate_count,
    first(operation_time ORDER BY abs(operation_time::DATE - order_date), operation_time) AS payment_time
FROM totals
LEFT JOIN (
    FROM bank_operations WHERE description = 'Доставка Брюквица' AND status <> 'FAILED' AND payment_currency = 'RUB'
) p ON p.account_id = totals.account_id AND payment_amount = -order_total
    AND abs(operation_time::DATE - order_date) <= 3
GROUP BY ALL
