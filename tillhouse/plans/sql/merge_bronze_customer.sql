WITH loaded AS (FROM ${bronze_customer}),
final AS (
    FROM customer_changes
    WHERE c_customer_sk IS NOT NULL AND change_action IN ('DELETE', 'INSERT', 'UPDATE')
    QUALIFY row_number() OVER (
        PARTITION BY c_customer_sk ORDER BY batch_ts DESC, change_seq DESC, change_action DESC
    ) = 1
)
FROM loaded ANTI JOIN final USING (c_customer_sk)
UNION ALL
SELECT final.* EXCLUDE (change_seq, change_action, batch_ts)
FROM final LEFT JOIN loaded USING (c_customer_sk)
WHERE change_action <> 'DELETE'
