-- Every dated purchase, with whether next_basket_suggestions holds it out.
SELECT account_id, product_id, order_date = max(order_date) OVER (PARTITION BY account_id) AS is_held_out
FROM receipt_lines
WHERE product_id IS NOT NULL AND order_date IS NOT NULL
