-- Column-map entries of each job's latest COMPLETE event.
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY job_namespace, job_name
                                     ORDER BY event_time DESC, run_id DESC) AS rn
        FROM run_events WHERE event_type = 'COMPLETE') WHERE rn = 1),
m AS (SELECT UNNEST(column_map) AS c FROM latest)
SELECT DISTINCT c.src_namespace, c.src_dataset, c.src_column,
       c.dst_namespace, c.dst_dataset, c.dst_column
FROM m
