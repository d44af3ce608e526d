SELECT
    cycle_id,
    min(scheduled_time) AS cycle_start,
    count(*) AS run_count,
    bool_and(task_state = 'SUCCEEDED') AS all_succeeded,
    if(count(completed_time) = count(*), (epoch_us(max(completed_time)) - epoch_us(cycle_start)) / 1e6, NULL)
        AS latency_seconds,
    latency_seconds > 60 AS overran,
    first(lower(task_name) ORDER BY took DESC, run_id) FILTER (took IS NOT NULL) AS slowest_task
FROM (SELECT *, epoch_us(completed_time) - epoch_us(started_time) AS took FROM task_runs)
WHERE cycle_id IN (SELECT cycle_id FROM task_runs WHERE lower(task_name) = 'root_process_data')
GROUP BY cycle_id
