SELECT
    row_number() OVER (ORDER BY scheduled_time DESC, run_id DESC)::INTEGER AS row_position,
    run_id, deployment, task_name, task_state, scheduled_time, completed_time
FROM task_runs
WHERE lower(task_name) = 'root_process_data'
    AND scheduled_time >= (SELECT max(scheduled_time) FROM task_runs) - INTERVAL 4 HOUR
QUALIFY row_position <= 5
ORDER BY row_position
