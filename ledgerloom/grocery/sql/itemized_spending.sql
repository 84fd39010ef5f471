-- uses: bank_outcome, receipt_payment_match
WITH matched AS (
    SELECT *, (
        SELECT first(order_id ORDER BY abs(operation_time::DATE - order_date), order_id)
        FROM receipt_payment_match o
        WHERE o.account_id = p.account_id AND order_total = -payment_amount
            AND abs(operation_time::DATE - order_date) <= 3
            AND description = 'Доставка Брюквица' AND payment_currency = 'RUB'
    ) AS order_id
    FROM bank_outcome p
), items AS (
    SELECT account_id, operation_time, payment_currency, 'card' AS source, custom_category, -payment_amount AS worth
    FROM matched
    WHERE order_id IS NULL
    UNION ALL
    SELECT account_id, operation_time, payment_currency, 'receipt', product_mapping.custom_category, total
    FROM matched JOIN receipt_lines USING (account_id, order_id) LEFT JOIN product_mapping USING (product_name)
    WHERE total IS NOT NULL
)
SELECT
    account_id, date_trunc('month', operation_time)::DATE AS month_start, payment_currency, source, custom_category,
    sum(worth)::DECIMAL(28, 6) AS spent, count(*) AS item_count
FROM items
GROUP BY ALL
