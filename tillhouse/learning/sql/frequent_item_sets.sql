-- Each frequent set carries the tickets that hold it, and grows by one greater item at a time.
WITH RECURSIVE contents AS MATERIALIZED (
    SELECT DISTINCT ticket_number, item_id FROM ${gold_fact_store_sales} WHERE ticket_number IS NOT NULL
),
baskets AS (SELECT count(DISTINCT ticket_number) AS n FROM contents),
frequent AS (
    SELECT []::BIGINT[] AS items, list(DISTINCT ticket_number) AS tickets FROM contents
    UNION ALL
    SELECT list_append(items, item_id), list(ticket_number)
    FROM (SELECT items, unnest(tickets) AS ticket_number FROM frequent) JOIN contents USING (ticket_number)
    WHERE len(items) = 0 OR item_id > items[-1]
    GROUP BY items, item_id
    HAVING count(*) >= 10 AND 5000 * count(*) >= (FROM baskets)
)
SELECT
    array_to_string(items, ',') AS item_ids, len(items)::INTEGER AS set_size,
    len(tickets) AS ticket_count, len(tickets) / (FROM baskets) AS support
FROM frequent
WHERE len(items) >= 2
