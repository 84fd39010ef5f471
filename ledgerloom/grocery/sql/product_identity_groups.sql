WITH RECURSIVE sightings AS (
    SELECT DISTINCT product_id, product_name, article FROM receipt_lines WHERE product_id IS NOT NULL
), links AS (
    SELECT a.product_id AS a, b.product_id AS b FROM sightings a JOIN sightings b USING (product_name)
    UNION
    SELECT a.product_id, b.product_id FROM sightings a JOIN sightings b USING (article) WHERE article <> 0
), reachable AS (
    SELECT product_id, product_id AS other FROM sightings
    UNION
    SELECT product_id, b FROM reachable JOIN links ON other = a
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY product_id
