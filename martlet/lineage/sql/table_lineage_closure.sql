-- Downstream reachability between distinct datasets at the shortest depth.
WITH RECURSIVE latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY job_namespace, job_name
                                     ORDER BY event_time DESC, run_id DESC) AS rn
        FROM run_events WHERE event_type = 'COMPLETE') WHERE rn = 1),
i AS (SELECT UNNEST(inputs) AS d, outputs FROM latest),
io AS (SELECT d, UNNEST(outputs) AS o FROM i),
edges AS (SELECT DISTINCT d.namespace AS sn, d.name AS s, o.namespace AS dn, o.name AS t FROM io),
walk(fn, f, tn, t, depth) USING KEY (fn, f, tn, t) AS (
    SELECT sn, s, dn, t, 1 FROM edges WHERE NOT (sn = dn AND s = t)
    UNION
    SELECT w.fn, w.f, e.dn, e.t, w.depth + 1
    FROM walk w JOIN edges e ON w.tn = e.sn AND w.t = e.s
    LEFT JOIN recurring.walk r ON r.fn = w.fn AND r.f = w.f AND r.tn = e.dn AND r.t = e.t
    WHERE NOT (w.fn = e.dn AND w.f = e.t) AND r.fn IS NULL
)
SELECT fn AS from_namespace, f AS from_name, tn AS to_namespace, t AS to_name,
       CAST(MIN(depth) AS INTEGER) AS depth
FROM walk GROUP BY ALL
