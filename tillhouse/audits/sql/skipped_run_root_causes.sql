WITH RECURSIVE links AS (
    SELECT DISTINCT waiting.run_id, awaited.run_id AS awaited_id, skips
    FROM (
        SELECT run_id, cycle_id, unnest(predecessors) AS predecessor, count(*) OVER (PARTITION BY cycle_id) AS skips
        FROM task_runs
        WHERE task_state = 'SKIPPED'
    ) waiting
    JOIN task_runs awaited ON awaited.cycle_id = waiting.cycle_id AND lower(awaited.task_name) = lower(predecessor)
),
paths AS (
    SELECT run_id, awaited_id, 1 AS hops FROM links
    UNION
    SELECT paths.run_id, links.awaited_id, hops + 1
    FROM paths JOIN links ON links.run_id = paths.awaited_id
    WHERE hops < skips
)
SELECT paths.run_id, cause.run_id AS cause_run_id, lower(task_name) AS cause_task, min(hops) AS hops
FROM paths JOIN task_runs cause ON cause.run_id = awaited_id
WHERE task_state IN ('FAILED', 'CANCELLED')
GROUP BY ALL
