-- Grows each set by one product at a time, keeping the list of baskets that contain it.
WITH RECURSIVE members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY account_id, order_id) AS basket, product_id
    FROM receipt_lines
    WHERE product_id IS NOT NULL
), products AS (
    SELECT product_id, list(basket) AS baskets, count(*) / (SELECT max(basket) FROM members) AS expected_share
    FROM members
    GROUP BY product_id
    HAVING count(*) >= 10
), grown AS (
    SELECT [product_id] AS ids, baskets, expected_share FROM products
    UNION ALL
    SELECT list_append(ids, product_id), list_intersect(g.baskets, p.baskets), g.expected_share * p.expected_share
    FROM grown g JOIN products p ON product_id > ids[-1]
    WHERE len(list_intersect(g.baskets, p.baskets)) >= 10
)
SELECT
    array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, len(baskets) AS basket_count,
    len(baskets) / (SELECT max(basket) FROM members) / expected_share AS lift
FROM grown
WHERE len(ids) > 1
