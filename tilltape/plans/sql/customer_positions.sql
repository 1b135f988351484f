WITH positions AS (
    SELECT customer_id, symbol, CAST(coalesce(sum(shares) FILTER (is_purchase), 0) AS BIGINT) AS bought,
           CAST(coalesce(sum(shares) FILTER (is_purchase IS NOT TRUE), 0) AS BIGINT) AS sold
    FROM trades
    WHERE customer_id IS NOT NULL AND symbol IS NOT NULL
    GROUP BY customer_id, symbol
)
SELECT positions.*, bought - sold AS net_shares, CASE WHEN isfinite(price) THEN price END AS latest_price,
       net_shares * latest_price AS market_value
FROM positions
LEFT JOIN {{latest_by_key}} USING (symbol)
