WITH starts AS (
    SELECT *, coalesce(last_name, 'null') || ', ' || coalesce(first_name, 'null') AS display_name
    FROM account_holders
    WHERE customer_id IS NOT NULL
    QUALIFY display_name IS DISTINCT FROM lag(display_name) OVER (PARTITION BY customer_id ORDER BY seq)
)
SELECT customer_id, CAST(row_number() OVER versions AS INTEGER) AS version, display_name, seq AS first_seq,
       arrived_at AS valid_from, lead(arrived_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY customer_id ORDER BY seq)
