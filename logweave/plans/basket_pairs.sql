-- Every 2-item combination of the distinct non-null items of each basket.
WITH i AS (SELECT DISTINCT basket_id, item_id FROM baskets WHERE item_id IS NOT NULL)
SELECT a.basket_id, a.item_id AS item_1, b.item_id AS item_2
FROM i a JOIN i b ON a.basket_id = b.basket_id AND a.item_id < b.item_id
