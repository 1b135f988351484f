SELECT n.seq, n.industry,
       count(*) FILTER (t.traded_at < n.arrived_at) AS trades_before,
       count(*) FILTER (t.traded_at >= n.arrived_at) AS trades_after,
       CAST(coalesce(sum(t.shares) FILTER (t.traded_at < n.arrived_at), 0) AS BIGINT) AS shares_before,
       CAST(coalesce(sum(t.shares) FILTER (t.traded_at >= n.arrived_at), 0) AS BIGINT) AS shares_after
FROM industry_news n
LEFT JOIN trades t ON t.industry = n.industry
                  AND t.traded_at >= n.arrived_at - INTERVAL 20 MINUTE
                  AND t.traded_at < n.arrived_at + INTERVAL 20 MINUTE
WHERE n.industry IS NOT NULL
GROUP BY n.seq, n.industry
