SELECT
    deployment,
    lower(task_name) AS task_name,
    scheduled_time::DATE AS run_date,
    count(*) AS run_count,
    count(*) FILTER (task_state = 'SUCCEEDED') AS succeeded_runs,
    count(*) FILTER (task_state = 'FAILED') AS failed_runs,
    count(*) FILTER (task_state = 'SKIPPED') AS skipped_runs,
    failed_runs / nullif(failed_runs + succeeded_runs, 0) AS failure_rate,
    avg(seconds) FILTER (task_state = 'SUCCEEDED') AS mean_seconds,
    max(seconds) FILTER (task_state = 'SUCCEEDED') AS max_seconds
FROM (SELECT *, (epoch_us(completed_time) - epoch_us(started_time)) / 1e6 AS seconds FROM task_runs)
GROUP BY 1, 2, 3
