WITH priced AS (
    SELECT *, price / max(price) OVER (PARTITION BY symbol ORDER BY seq) AS ratio
    FROM ticks
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
), closes AS (
    SELECT symbol, CAST(timezone('UTC', arrived_at) AS DATE) AS quoted_on, last(price ORDER BY seq) AS closing,
           min(ratio) AS ratio
    FROM priced
    GROUP BY ALL
), changes AS (
    SELECT *, ln(closing / lag(closing) OVER (PARTITION BY symbol ORDER BY quoted_on)) AS change FROM closes
)
SELECT symbol, count(*) AS quoted_days, stddev_samp(change) AS realised_volatility, min(ratio) AS worst_ratio,
       (SELECT last(volatility ORDER BY seq) FROM companies c WHERE upper(c.symbol) = changes.symbol) AS stated_volatility
FROM changes
GROUP BY symbol
