WITH receipts AS (
    SELECT DISTINCT request_id, TRY_CAST(receipt_json AS JSON) AS receipt FROM sale_requests
),
entries AS (
    SELECT request_id, place::INTEGER AS entry_position, receipt -> place AS entry
    FROM (SELECT *, unnest(range(json_array_length(receipt)::BIGINT)) AS place FROM receipts)
)
SELECT
    request_id,
    entry_position,
    CASE WHEN regexp_full_match(entry -> 'customer_id', '-?\d+|"\d+"')
        THEN TRY_CAST(entry ->> 'customer_id' AS BIGINT)
    END AS customer_id,
    CASE WHEN regexp_full_match(entry -> 'ticket_id', '-?\d+|"\d+"')
        THEN TRY_CAST(entry ->> 'ticket_id' AS BIGINT)
    END AS ticket_id,
    CASE (entry -> 'create_new_customer')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS create_new_customer
FROM entries
