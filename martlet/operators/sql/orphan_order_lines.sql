-- Distinct order lines whose order id appears in no order delivery.
SELECT item_id, order_id, product_id, price, quantity, ingested_at FROM (
    SELECT DISTINCT ON (item_id) * FROM shop_order_lines
    ORDER BY item_id, ingested_at, price NULLS FIRST, quantity NULLS FIRST) ld
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = ld.order_id)
