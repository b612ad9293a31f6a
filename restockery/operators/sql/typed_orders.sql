-- Every order line with its business day and till time, null where unreadable.
SELECT *,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE) END AS business_day,
       CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                 AND order_timestamp >= '0001'
            THEN try_cast(order_timestamp AS TIMESTAMP) END AS till_time
FROM orders_raw
