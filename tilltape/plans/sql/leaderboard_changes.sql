WITH flushed AS (
    SELECT credited.industry, symbol, time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS flush_at,
           sum(coalesce(shares, 0)) AS shares
    FROM trades
    JOIN {{share_volume_by_symbol}} credited USING (symbol)
    GROUP BY ALL
), volumes AS (
    SELECT industry, flush_at, symbol, CAST(sum(shares) OVER (PARTITION BY symbol ORDER BY flush_at) AS BIGINT) AS volume
    FROM (SELECT DISTINCT industry, flush_at FROM flushed)
    JOIN (SELECT DISTINCT industry, symbol FROM flushed) USING (industry)
    LEFT JOIN flushed USING (industry, flush_at, symbol)
), boards AS (
    SELECT industry, flush_at, array_to_string(list(symbol ORDER BY volume DESC, symbol)[1:5], ',') AS board,
           max(volume) AS leader_volume
    FROM volumes
    WHERE volume IS NOT NULL
    GROUP BY industry, flush_at
)
SELECT industry, flush_at, board, lag(board) OVER (PARTITION BY industry ORDER BY flush_at) AS previous_board,
       leader_volume
FROM boards
QUALIFY board IS DISTINCT FROM previous_board
