WITH a AS (SELECT seq, msg_key, payload FROM tick_log WHERE feed = 'table' AND msg_key IS NOT NULL),
b AS (SELECT seq, msg_key, payload FROM tick_log WHERE feed = 'stream' AND msg_key IS NOT NULL),
only_a AS (SELECT msg_key, payload FROM a EXCEPT ALL SELECT msg_key, payload FROM b),
only_b AS (SELECT msg_key, payload FROM b EXCEPT ALL SELECT msg_key, payload FROM a),
keys_a AS (SELECT msg_key, count(*) AS records, last(payload ORDER BY seq) AS latest FROM a GROUP BY msg_key),
keys_b AS (SELECT msg_key, count(*) AS records, last(payload ORDER BY seq) AS latest FROM b GROUP BY msg_key)
SELECT msg_key, coalesce(keys_a.records, 0) AS table_records, coalesce(keys_b.records, 0) AS stream_records,
       (SELECT count(*) FROM only_a WHERE only_a.msg_key = keys_a.msg_key) AS only_in_table,
       (SELECT count(*) FROM only_b WHERE only_b.msg_key = keys_b.msg_key) AS only_in_stream,
       table_records > 0 AND stream_records > 0 AND keys_a.latest IS NOT DISTINCT FROM keys_b.latest AS latest_agrees
FROM keys_a
FULL JOIN keys_b USING (msg_key)
