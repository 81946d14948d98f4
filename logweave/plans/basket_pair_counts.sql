-- Number of baskets holding each pair of distinct items.
WITH i AS (SELECT DISTINCT basket_id, item_id FROM baskets WHERE item_id IS NOT NULL)
SELECT a.item_id AS item_1, b.item_id AS item_2, CAST(count(*) AS BIGINT) AS baskets
FROM i a JOIN i b ON a.basket_id = b.basket_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
