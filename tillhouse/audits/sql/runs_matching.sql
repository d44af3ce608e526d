SELECT run_id, deployment, task_name, task_state, scheduled_time, completed_time
FROM task_runs
WHERE contains(lower(task_name), 'process')
ORDER BY scheduled_time DESC, run_id DESC
