WITH sold AS (
    SELECT zip_code, week_start, item_purchased AS item,
           CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units, sum(amount) AS amount
    FROM {{valued_purchases}}
    WHERE zip_code IS NOT NULL AND item_purchased IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT zip_code, week_start,
       CAST(row_number() OVER (PARTITION BY zip_code, week_start ORDER BY units DESC, item) AS INTEGER) AS place,
       item, units, amount
FROM sold
QUALIFY place <= 5
