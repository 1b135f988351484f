WITH verdicts AS (
    SELECT 'purchase_log' AS log, arrived_at, status FROM purchase_log JOIN {{purchase_ingest}} USING (seq)
    UNION ALL
    SELECT 'trade_log', arrived_at, status FROM trade_log JOIN {{trade_ingest}} USING (seq)
    UNION ALL
    SELECT 'tick_log', arrived_at,
           CASE WHEN seq IN (SELECT seq FROM {{decoded_quotes}}) THEN 'ok'
                WHEN json_valid(payload) AND starts_with(ltrim(payload, E' \t\n\r'), '{') THEN 'bad_value'
                ELSE 'bad_json'
           END
    FROM tick_log
)
SELECT log, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day, count(*) AS records,
       count(*) FILTER (status = 'empty') AS empty, count(*) FILTER (status = 'bad_json') AS bad_json,
       count(*) FILTER (status = 'bad_value') AS bad_value, count(*) FILTER (status = 'missing_field') AS missing_field,
       count(*) FILTER (status <> 'ok') / count(*) AS reject_rate
FROM verdicts
GROUP BY log, arrival_day
