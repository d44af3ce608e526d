WITH versions AS MATERIALIZED (
    SELECT *, coalesce(from_dt, '-infinity') AS since, coalesce(to_dt, 'infinity') AS till,
        row_number() OVER () AS number
    FROM (
        SELECT 'customer' AS entity, customer_id AS entity_id, from_dt, to_dt, current_flag FROM ${scd2_dim_customer}
        UNION ALL SELECT 'store', store_id, from_dt, to_dt, current_flag FROM ${scd2_dim_store}
    )
),
compared AS (
    SELECT
        entity, entity_id, this.number, this.current_flag, this.to_dt,
        count(*) FILTER (
            other.number > this.number AND greatest(this.since, other.since) < least(this.till, other.till)
        ) AS overlapping,
        bool_or(other.since > this.to_dt) AND NOT bool_or(other.since <= this.to_dt AND this.to_dt < other.till) AS gap
    FROM versions this JOIN versions other USING (entity, entity_id)
    GROUP BY entity, entity_id, this.number, this.current_flag, this.to_dt
)
SELECT
    entity, entity_id, count(*) AS version_count, count(*) FILTER (current_flag) AS current_count,
    sum(overlapping)::BIGINT AS overlap_pairs, count(DISTINCT to_dt) FILTER (gap) AS gap_count
FROM compared
GROUP BY ALL
HAVING current_count <> 1 OR overlap_pairs > 0 OR gap_count > 0
