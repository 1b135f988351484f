WITH runs AS (
    SELECT *, count(*) FILTER (price IS NULL) OVER (PARTITION BY symbol ORDER BY seq) AS run
    FROM ticks
    WHERE symbol IS NOT NULL AND (price IS NULL OR isfinite(price))
), histories AS (
    SELECT seq, symbol, price, list(price) OVER (PARTITION BY symbol, run ORDER BY seq) AS so_far
    FROM runs
    WHERE price IS NOT NULL
)
SELECT seq, symbol, price, list_reduce(so_far, lambda average, next: 0.2 * next + 0.8 * average) AS smoothed_price,
       len(so_far) AS ticks_seen
FROM histories
