WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY account_id, product_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT account_id, product_id, order_date FROM receipt_lines)
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
), staples AS (
    SELECT account_id, product_id, count(*) AS day_count, max(order_date) AS last_day, median(gap)::DOUBLE AS median_gap
    FROM gaps
    GROUP BY ALL
    HAVING day_count >= 3
)
SELECT *, last_day + ceil(median_gap)::INT AS next_due, next_due <= DATE '2024-12-31' AS is_due FROM staples
