WITH volumes AS (
    SELECT symbol, first(industry ORDER BY seq) AS industry, CAST(sum(shares) AS BIGINT) AS volume
    FROM {{decoded_trades}}
    WHERE status = 'ok' AND symbol IS NOT NULL
    GROUP BY symbol
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY industry ORDER BY volume DESC, symbol) AS place FROM volumes
)
SELECT industry, CAST(count(*) AS INTEGER) AS entries,
       string_agg(format(E'\n{}){}:{:,}\n', place, symbol, volume), '' ORDER BY place) AS leaderboard
FROM ranked
WHERE industry IS NOT NULL AND place <= 5
GROUP BY industry
