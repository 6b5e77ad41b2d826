-- One row per line id (earliest delivery, then least price, then least quantity).
WITH r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY ingested_at ASC NULLS FIRST,
               price ASC NULLS FIRST, quantity ASC NULLS FIRST, order_id, product_id) AS rn,
           COUNT(*) OVER (PARTITION BY item_id) AS copies
    FROM shop_order_lines)
SELECT item_id, order_id, product_id, price, quantity, ingested_at, CAST(copies AS BIGINT) AS copies
FROM r WHERE rn = 1
