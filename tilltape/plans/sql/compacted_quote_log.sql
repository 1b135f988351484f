SELECT * FROM tick_log
WHERE seq IN (SELECT max(seq) FROM {{decoded_quotes}} WHERE feed = 'table' AND msg_key IS NOT NULL GROUP BY msg_key)
