-- One row per run from its START and end events.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM run_events ORDER BY event_id)
SELECT run_id, MIN(job_namespace) AS job_namespace, MIN(job_name) AS job_name,
       MIN(CASE WHEN event_type = 'START' THEN event_time END) AS started_at,
       MAX(CASE WHEN event_type IN ('COMPLETE', 'FAIL') THEN event_time END) AS ended_at,
       CASE WHEN bool_or(event_type = 'COMPLETE') THEN 'COMPLETE'
            WHEN bool_or(event_type = 'FAIL') THEN 'FAIL' ELSE 'RUNNING' END AS state,
       arg_max(row_count, event_time) FILTER (WHERE event_type = 'COMPLETE') AS row_count,
       (epoch_us(MAX(CASE WHEN event_type IN ('COMPLETE', 'FAIL') THEN event_time END))
        - epoch_us(MIN(CASE WHEN event_type = 'START' THEN event_time END))) / 1e6 AS duration_seconds
FROM e GROUP BY run_id
