-- Current orders with no line delivery.
WITH oc AS (SELECT order_id, customer_id, order_date, status, lower(trim(status)) AS status_clean, ingested_at FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM shop_orders) WHERE rn = 1)
SELECT order_id, customer_id, order_date, status_clean, ingested_at FROM oc
WHERE NOT EXISTS (SELECT 1 FROM shop_order_lines l WHERE l.order_id = oc.order_id)
