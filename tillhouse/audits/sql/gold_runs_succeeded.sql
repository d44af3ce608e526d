SELECT run_id, deployment, task_name, task_state, scheduled_time, completed_time
FROM task_runs
WHERE regexp_matches(lower(task_name), '(?s)process.(dim|fac)') AND task_state = 'SUCCEEDED'
ORDER BY scheduled_time DESC, run_id DESC
