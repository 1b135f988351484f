WITH together AS (
    SELECT c.item_purchased AS coffee_item, e.item_purchased AS electronics_item,
           count(*) AS pairs, count(DISTINCT pair.customer_id) AS customers
    FROM {{purchase_pairs_backfill}} pair
    JOIN purchases c ON c.seq = coffee_seq
    JOIN purchases e ON e.seq = electronics_seq
    WHERE c.item_purchased IS NOT NULL AND e.item_purchased IS NOT NULL
    GROUP BY ALL
)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY coffee_item) AS confidence,
       confidence / (sum(pairs) OVER (PARTITION BY electronics_item) / sum(pairs) OVER ()) AS lift
FROM together
