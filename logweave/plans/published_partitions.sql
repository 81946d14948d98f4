SELECT 'lineitem' AS table_name, [l_returnflag, l_linestatus, CAST(l_linenumber AS VARCHAR)] AS partition_values,
       count(*) AS "rows", min(l_orderkey) AS min_id, max(l_orderkey) AS max_id
FROM lineitem GROUP BY l_returnflag, l_linestatus, l_linenumber
UNION ALL
SELECT 'orders', [o_orderstatus, o_orderpriority], count(*), min(o_orderkey), max(o_orderkey)
FROM orders GROUP BY o_orderstatus, o_orderpriority
UNION ALL
SELECT 'events', [event_type], count(*), min(event_id), max(event_id) FROM events GROUP BY event_type
UNION ALL
SELECT 'baskets', [CAST(qty AS VARCHAR)], count(*), min(basket_id), max(basket_id) FROM baskets GROUP BY qty
