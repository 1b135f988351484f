SELECT seq, customer_id AS msg_key,
       coalesce(last_name, 'null') || ', ' || coalesce(first_name, 'null') AS display_name,
       seq = max(seq) OVER (PARTITION BY customer_id) AS is_current
FROM account_holders
WHERE customer_id IS NOT NULL
