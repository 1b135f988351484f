WITH used AS (
    SELECT symbol, coalesce(shares, 0) AS shares, CAST(timezone('UTC', traded_at) AS DATE) AS traded_on,
           first_value(industry) OVER (PARTITION BY symbol ORDER BY seq) AS industry
    FROM trades
    WHERE symbol IS NOT NULL AND traded_at IS NOT NULL
), volumes AS (
    SELECT trade_day, industry, symbol, CAST(sum(shares) AS BIGINT) AS volume
    FROM (SELECT DISTINCT traded_on AS trade_day FROM used)
    JOIN used ON traded_on <= trade_day
    WHERE industry IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY trade_day, industry ORDER BY volume DESC, symbol) AS INTEGER) AS place
    FROM volumes
)
SELECT trade_day, industry, place, symbol, volume,
       lag(place) OVER (PARTITION BY symbol ORDER BY trade_day) AS previous_place
FROM ranked
QUALIFY place <= 5
