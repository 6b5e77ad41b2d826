-- Clean order fact: current orders with at least one distinct line, named by
-- the current customer row.
WITH oc AS (SELECT order_id, customer_id, order_date, status, lower(trim(status)) AS status_clean, ingested_at FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn FROM shop_orders) WHERE rn = 1),
ld AS (SELECT DISTINCT ON (item_id) item_id, order_id, price, quantity
       FROM shop_order_lines ORDER BY item_id, ingested_at, price NULLS FIRST, quantity NULLS FIRST),
cc AS (SELECT customer_id, customer_name, email FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST,
               customer_name DESC NULLS LAST, email DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
        FROM shop_customers) WHERE rn = 1),
per AS (SELECT order_id, SUM(price * quantity) AS amount, SUM(quantity) AS units, COUNT(*) AS n
        FROM ld GROUP BY order_id)
SELECT oc.order_id, oc.customer_id, cc.customer_name, cc.email AS customer_email, oc.order_date,
       oc.status_clean AS order_status, CAST(per.amount AS DOUBLE) AS total_order_amount,
       CAST(per.units AS BIGINT) AS total_items_count, CAST(per.n AS BIGINT) AS line_count
FROM oc JOIN per ON oc.order_id = per.order_id
LEFT JOIN cc ON oc.customer_id = cc.customer_id
