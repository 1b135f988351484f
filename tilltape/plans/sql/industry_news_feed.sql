SELECT industry, max(seq) AS news_seq, last(headline ORDER BY seq) AS headline
FROM {{distinct_industries}}
LEFT JOIN (SELECT * FROM industry_news WHERE headline IS NOT NULL) USING (industry)
GROUP BY industry
