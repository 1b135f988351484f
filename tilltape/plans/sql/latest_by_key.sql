SELECT symbol, seq, price
FROM ticks
WHERE symbol IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY symbol) AND price IS NOT NULL
