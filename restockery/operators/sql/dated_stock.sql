-- The stock rows of a real day.
SELECT * EXCLUDE (snapshot_date), try_cast(snapshot_date AS DATE) AS stock_date
FROM stock_raw
WHERE regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') AND try_cast(snapshot_date AS DATE) >= DATE '0001-01-01'
