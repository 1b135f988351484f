WITH volumes AS (
    SELECT time_bucket(INTERVAL 20 MINUTE, traded_at) - to_minutes(back) AS window_start, industry, symbol,
           CAST(sum(coalesce(shares, 0)) AS BIGINT) AS volume
    FROM (SELECT *, unnest([0, 20, 40]) AS back FROM trades)
    WHERE symbol IS NOT NULL AND industry IS NOT NULL
      AND abs(epoch_us(arrived_at) - epoch_us(traded_at)) <= 40 * 60e6
    GROUP BY ALL
)
SELECT window_start, industry,
       CAST(row_number() OVER (PARTITION BY window_start, industry ORDER BY volume DESC, symbol) AS INTEGER) AS place,
       symbol, volume
FROM volumes
QUALIFY place <= 5
