"""DuckDB reference queries for the jobs in ``runs`` that do not parse HTML."""

ATTEMPT_REPORT = """
WITH shops AS (
    SELECT run_id, module, store, count(*) AS tries, max(attempt) AS highest,
           bool_or(ended_at IS NOT NULL AND error_text IS NULL) AS done,
           (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 6e7 AS minutes,
           first(error_text ORDER BY started_at DESC, attempt_id DESC) FILTER (error_text IS NOT NULL) AS message
    FROM (SELECT DISTINCT * FROM job_attempts) GROUP BY ALL)
SELECT run_id, module, store, tries,
       CASE WHEN done THEN 'done' WHEN highest >= 5 THEN 'failed' ELSE 'unfinished' END AS outcome,
       CASE WHEN NOT done AND highest < 5 THEN highest + 1 END AS next_attempt,
       minutes, string_split(message, chr(10))[1] AS last_error
FROM shops
"""

MODULE_STATUS = f"""
WITH runs AS (
    SELECT module, run_id, count(*) AS shops, count(*) FILTER (outcome = 'done') AS done
    FROM ({ATTEMPT_REPORT}) GROUP BY ALL)
SELECT *, CASE WHEN done = shops THEN 'working' WHEN done > 0 THEN 'degraded' ELSE 'down' END AS state,
       (SELECT max(run_id) FROM runs clean WHERE clean.module = runs.module AND done = shops) AS last_clean_run
FROM runs QUALIFY run_id = max(run_id) OVER (PARTITION BY module)
"""
