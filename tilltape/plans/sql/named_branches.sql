SELECT 'side-' || route AS branch, seq, customer_id AS msg_key FROM {{route_by_department}}
