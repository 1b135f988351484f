SELECT * EXCLUDE (arrived_at)
FROM trades
WINDOW copies AS (
    PARTITION BY symbol, sector, industry, shares, share_price, customer_id, traded_at, is_purchase ORDER BY seq
)
QUALIFY coalesce(abs(epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER copies)) > 3600e6, true)
