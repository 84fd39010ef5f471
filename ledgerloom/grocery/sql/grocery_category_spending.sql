SELECT *, spent / nullif(sum(spent) OVER (PARTITION BY account_id, month_start), 0) AS month_share
FROM (
    SELECT
        account_id, date_trunc('month', order_date)::DATE AS month_start, custom_category,
        count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        coalesce(sum(total), 0)::DECIMAL(28, 6) AS spent
    FROM receipt_lines LEFT JOIN product_mapping USING (product_name)
    GROUP BY ALL
)
