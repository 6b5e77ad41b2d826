-- Current orders whose customer is null or never delivered.
WITH oc AS (SELECT order_id, customer_id, order_date, status, lower(trim(status)) AS status_clean, ingested_at FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM shop_orders) WHERE rn = 1)
SELECT order_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason,
       order_date, status_clean
FROM oc
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = oc.customer_id)
