WITH lags AS (
    SELECT store_id, epoch_us(arrived_at) // 1000 - epoch_us(purchase_date) // 1000 AS lag_ms FROM purchases
)
SELECT store_id, count(*) AS records, count(*) - count(lag_ms) AS undated,
       count(*) FILTER (lag_ms < 0) AS early, count(*) FILTER (lag_ms > 40 * 60000) AS late,
       list(lag_ms ORDER BY lag_ms NULLS LAST)[(count(lag_ms) * 50 + 99) // 100] AS median_lag_ms,
       list(lag_ms ORDER BY lag_ms NULLS LAST)[(count(lag_ms) * 99 + 99) // 100] AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY store_id
