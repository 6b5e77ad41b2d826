-- Input -> output dataset edges of each job's latest COMPLETE event.
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY job_namespace, job_name
                                     ORDER BY event_time DESC, run_id DESC) AS rn
        FROM run_events WHERE event_type = 'COMPLETE') WHERE rn = 1),
i AS (SELECT job_namespace, job_name, UNNEST(inputs) AS d, outputs FROM latest),
io AS (SELECT job_namespace, job_name, d, UNNEST(outputs) AS o FROM i)
SELECT DISTINCT d.namespace AS src_namespace, d.name AS src_name,
       o.namespace AS dst_namespace, o.name AS dst_name, job_namespace, job_name
FROM io
