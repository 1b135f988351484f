WITH valid AS (
    SELECT *, credit_card_number AS card, item_purchased AS item, price * quantity AS amount
    FROM {{purchase_ingest}}
    WHERE status = 'ok'
)
SELECT lower(department) AS sink, seq, card, item, purchase_date
FROM valid WHERE lower(department) IN ('coffee', 'electronics')
UNION ALL BY NAME
SELECT 'patterns' AS sink, seq, item, purchase_date, zip_code, amount FROM valid
UNION ALL BY NAME
SELECT 'rewards' AS sink, seq, amount,
       coalesce(last_name, 'null') || ',' || coalesce(first_name, 'null') AS member,
       TRY_CAST(trunc(amount) AS BIGINT) AS points
FROM valid
UNION ALL BY NAME
SELECT 'purchases' AS sink, seq, card, item, purchase_date, epoch_us(purchase_date) // 1000 AS time_key
FROM valid WHERE price > 5
UNION ALL BY NAME
SELECT 'audit' AS sink, seq, item, purchase_date FROM valid WHERE employee_id = '48971'
