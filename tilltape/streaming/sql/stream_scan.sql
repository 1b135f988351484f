SELECT seq, arrived_at AS record_time, feed, msg_key, payload
FROM tick_log
