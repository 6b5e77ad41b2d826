-- Completed revenue, units, orders and order-date range per product.
WITH oc AS (
    SELECT order_id, order_date, lower(trim(status)) AS status_clean FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST,
                   status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
        FROM shop_orders) WHERE rn = 1),
ld AS (SELECT DISTINCT ON (item_id) item_id, order_id, product_id, price, quantity
       FROM shop_order_lines ORDER BY item_id, ingested_at, price NULLS FIRST, quantity NULLS FIRST)
SELECT ld.product_id,
       CAST(SUM(ld.price * ld.quantity) AS DOUBLE) AS product_revenue,
       CAST(SUM(ld.quantity) AS BIGINT) AS units_sold,
       CAST(COUNT(DISTINCT ld.order_id) AS BIGINT) AS orders_count,
       MIN(oc.order_date) AS first_order_date, MAX(oc.order_date) AS last_order_date
FROM ld JOIN oc ON ld.order_id = oc.order_id
WHERE oc.status_clean = 'completed'
GROUP BY ld.product_id
