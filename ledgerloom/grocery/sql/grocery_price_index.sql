WITH means AS (
    SELECT custom_category, product_name, date_trunc('month', order_date)::DATE AS month_start, avg(price) AS price
    FROM receipt_lines JOIN product_mapping USING (product_name)
    WHERE order_date IS NOT NULL AND price > 0 AND custom_category IS NOT NULL
    GROUP BY ALL
), factors AS (
    SELECT
        m.custom_category, m.month_start, count(p.price) AS matched_count,
        coalesce(geomean(m.price / p.price), 1) AS monthly_factor
    FROM means m
    LEFT JOIN means p ON p.product_name = m.product_name AND p.month_start + INTERVAL 1 MONTH = m.month_start
    GROUP BY m.custom_category, m.month_start
)
SELECT *, 100 * product(monthly_factor) OVER (PARTITION BY custom_category ORDER BY month_start) AS price_index
FROM factors
