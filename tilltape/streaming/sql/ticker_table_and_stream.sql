WITH quotes AS {{decoded_quotes}}
SELECT * FROM quotes WHERE feed = 'stream'
UNION ALL
SELECT * FROM quotes WHERE feed = 'table' AND msg_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY msg_key) AND price IS NOT NULL
