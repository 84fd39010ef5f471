WITH days AS (
    SELECT product_id, order_date, max(price) AS price
    FROM receipt_lines
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND price > 0
    GROUP BY ALL
), periods AS (
    SELECT product_id, price, min(order_date) AS valid_from, count(*) AS day_count
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY product_id ORDER BY order_date)
                - row_number() OVER (PARTITION BY product_id, price ORDER BY order_date) AS island
        FROM days
    )
    GROUP BY product_id, price, island
)
SELECT
    product_id, valid_from, lead(valid_from) OVER history AS valid_to, price, day_count,
    price / lag(price) OVER history - 1 AS change_rate
FROM periods
WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
