SELECT industry, CAST(row_number() OVER (PARTITION BY industry ORDER BY volume DESC, symbol) AS INTEGER) AS place,
       symbol, volume
FROM {{share_volume_by_symbol}}
WHERE industry IS NOT NULL
QUALIFY place <= 5
