-- Newest delivery per order (ties: greatest status, nulls lowest) with a cleaned status.
WITH r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST,
               status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn,
           COUNT(*) OVER (PARTITION BY order_id) AS deliveries
    FROM shop_orders)
SELECT order_id, customer_id, order_date, status, lower(trim(status)) AS status_clean,
       ingested_at, CAST(deliveries AS BIGINT) AS deliveries
FROM r WHERE rn = 1
