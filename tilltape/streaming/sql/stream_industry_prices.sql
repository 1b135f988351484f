WITH listed AS (
    SELECT upper(symbol) AS symbol, last(industry ORDER BY seq) AS industry FROM companies GROUP BY 1
)
SELECT industry, count(*) AS live_symbols, avg(price) AS mean_price, min(price) AS low_price,
       max(price) AS high_price, first(symbol ORDER BY price DESC, symbol) AS top_symbol
FROM {{latest_by_key}}
JOIN listed USING (symbol)
WHERE isfinite(price) AND industry IS NOT NULL
GROUP BY industry
