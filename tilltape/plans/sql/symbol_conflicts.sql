SELECT t.symbol, t.industry AS stated_industry, credited.industry AS credited_industry, count(*) AS trade_count,
       CAST(sum(coalesce(t.shares, 0)) AS BIGINT) AS shares,
       (SELECT count(DISTINCT company_name) FROM companies c WHERE upper(c.symbol) = t.symbol) AS listed_names
FROM trades t
JOIN {{share_volume_by_symbol}} credited USING (symbol)
WHERE t.industry IS NOT NULL AND t.industry IS DISTINCT FROM credited.industry
GROUP BY t.symbol, t.industry, credited.industry
