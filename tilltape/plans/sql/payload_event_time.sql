SELECT seq, arrived_at, purchase_date AS event_time, max(purchase_date) OVER (ORDER BY seq) AS stream_time,
       epoch_us(stream_time) - epoch_us(event_time) >= 40 * 60e6 AS is_late
FROM {{decoded_purchases}}
JOIN purchase_log USING (seq)
WHERE status = 'ok' AND purchase_date IS NOT NULL
