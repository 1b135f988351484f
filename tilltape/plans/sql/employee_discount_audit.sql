WITH sales AS (
    SELECT * FROM purchases
    WHERE employee_id IS NOT NULL AND item_purchased IS NOT NULL AND isfinite(price) AND price >= 0 AND quantity > 0
), items AS (
    SELECT item_purchased, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual FROM sales GROUP BY item_purchased
)
SELECT lower(employee_id) AS employee_id, count(*) AS sale_count,
       count(*) FILTER (price < usual / 2) AS underpriced, underpriced / sale_count AS rate,
       coalesce(sum(quantity * (usual - price)) FILTER (price < usual / 2), 0) AS shortfall
FROM sales
JOIN items USING (item_purchased)
GROUP BY 1
