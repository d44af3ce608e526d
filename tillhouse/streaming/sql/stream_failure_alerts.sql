WITH outcomes AS (
    SELECT
        run_id, deployment, lower(task_name) AS task, task_state, scheduled_time,
        count(*) FILTER (task_state = 'SUCCEEDED') OVER (
            PARTITION BY deployment, lower(task_name) ORDER BY scheduled_time DESC, run_id DESC
        ) AS successes_to_come
    FROM task_runs
    WHERE task_state IN ('FAILED', 'SUCCEEDED')
)
SELECT
    first(run_id ORDER BY scheduled_time, run_id) AS first_run_id,
    deployment,
    task AS task_name,
    count(*) FILTER (task_state = 'FAILED') AS failure_count,
    min(scheduled_time) AS first_failed_at,
    max(scheduled_time) FILTER (task_state = 'FAILED') AS last_failed_at,
    max(scheduled_time) FILTER (task_state = 'SUCCEEDED') AS recovered_at
FROM outcomes
GROUP BY deployment, task, successes_to_come
HAVING failure_count >= 3
