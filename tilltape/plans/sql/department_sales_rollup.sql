SELECT CASE grouping(store_id, department, purchase_day)
            WHEN 0 THEN 'day' WHEN 1 THEN 'department' WHEN 3 THEN 'store' ELSE 'total' END AS level,
       store_id, department, purchase_day, count(*) AS purchase_count, count(DISTINCT customer_id) AS customers,
       CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units, sum(amount) AS amount
FROM (SELECT * REPLACE (lower(department) AS department) FROM {{valued_purchases}})
GROUP BY ROLLUP (store_id, department, purchase_day)
HAVING purchase_count > 0
