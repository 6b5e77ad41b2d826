-- Newest delivery per customer (ties: greatest name, email, signup; nulls lowest).
WITH d AS (SELECT DISTINCT customer_id, customer_name, email, signup_date, ingested_at
           FROM shop_customers),
r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST,
               customer_name DESC NULLS LAST, email DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn,
           COUNT(*) OVER (PARTITION BY customer_id) AS versions,
           MIN(ingested_at) OVER (PARTITION BY customer_id) AS first_ingested_at
    FROM d)
SELECT customer_id, customer_name, email, signup_date, ingested_at,
       CAST(versions AS BIGINT) AS versions, first_ingested_at
FROM r WHERE rn = 1
