WITH totals AS (
    SELECT seq, symbol, first_value(industry) OVER so_far AS industry,
           CAST(sum(coalesce(shares, 0)) OVER so_far AS BIGINT) AS new_volume
    FROM trades
    WHERE symbol IS NOT NULL
    WINDOW so_far AS (PARTITION BY symbol ORDER BY seq)
)
SELECT seq, symbol, industry, lag(new_volume) OVER (PARTITION BY symbol ORDER BY seq) AS old_volume, new_volume
FROM totals
