WITH judged AS {{decoded_trades}}
SELECT seq, status, * EXCLUDE (seq, status) FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT seq, status FROM judged WHERE status <> 'ok'
