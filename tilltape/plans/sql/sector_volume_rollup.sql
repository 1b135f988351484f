SELECT CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'total' END AS level,
       sector, industry, count(*) AS symbols, CAST(sum(shares) AS BIGINT) AS volume,
       CAST(list_sum(list(shares ORDER BY shares DESC)[1:5]) AS BIGINT) AS top_five_volume
FROM {{reduce_trades_by_symbol}}
GROUP BY ROLLUP (sector, industry)
HAVING symbols > 0
