-- Per job: run counts by state and the latest run.
WITH runs AS (
    SELECT run_id, MIN(job_namespace) AS job_namespace, MIN(job_name) AS job_name,
           MIN(CASE WHEN event_type = 'START' THEN event_time END) AS started_at,
           MAX(CASE WHEN event_type IN ('COMPLETE', 'FAIL') THEN event_time END) AS ended_at,
           CASE WHEN bool_or(event_type = 'COMPLETE') THEN 'COMPLETE'
                WHEN bool_or(event_type = 'FAIL') THEN 'FAIL' ELSE 'RUNNING' END AS state
    FROM run_events GROUP BY run_id),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY job_namespace, job_name
                                 ORDER BY started_at DESC NULLS LAST, run_id DESC) AS rn
    FROM runs)
SELECT job_namespace, job_name, CAST(COUNT(*) AS BIGINT) AS runs,
       CAST(COUNT(*) FILTER (WHERE state = 'COMPLETE') AS BIGINT) AS completed,
       CAST(COUNT(*) FILTER (WHERE state = 'FAIL') AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE state = 'RUNNING') AS BIGINT) AS running,
       MAX(CASE WHEN rn = 1 THEN run_id END) AS last_run_id,
       MAX(CASE WHEN rn = 1 THEN state END) AS last_state,
       MAX(CASE WHEN rn = 1 THEN started_at END) AS last_started_at,
       MAX(CASE WHEN state = 'COMPLETE' THEN ended_at END) AS last_completed_at
FROM ranked GROUP BY job_namespace, job_name
