WITH changes AS (
    SELECT DISTINCT *, TRY_CAST(string_split(ss_sold_time, ':') AS INTEGER[]) AS clock
    FROM store_sales_changes
    WHERE ss_sold_date IS NOT NULL AND regexp_full_match(ss_sold_time, '\d\d?:\d\d?:\d\d?')
),
lags AS (
    SELECT
        ss_store_sk AS store_id,
        ss_sold_date + to_seconds(3600 * clock[1] + 60 * clock[2] + clock[3]) AS sold_at,
        floor((epoch_us(batch_ts) - epoch_us(sold_at)) / 1e6)::BIGINT AS seconds
    FROM changes
    WHERE clock[1] < 24 AND clock[2] < 60 AND clock[3] < 60
)
SELECT
    store_id, date_trunc('hour', sold_at) AS sale_hour_start,
    count(*) AS change_count, count(*) FILTER (seconds > 600) AS late_count, max(seconds) AS max_lag_seconds
FROM lags
GROUP BY ALL
