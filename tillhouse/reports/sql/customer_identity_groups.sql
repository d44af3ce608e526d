WITH RECURSIVE traits AS (
    SELECT
        c_customer_sk AS account, kind,
        translate(trim(trait, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (UNPIVOT src_customer ON c_email_address, c_login INTO NAME kind VALUE trait)
    WHERE account IS NOT NULL AND if(kind = 'c_login', folded <> '', contains(folded, '@'))
),
links AS (
    SELECT DISTINCT this.account, other.account AS linked FROM traits this JOIN traits other USING (kind, folded)
),
reach AS (
    SELECT c_customer_sk AS customer_id, c_customer_sk AS account FROM src_customer WHERE c_customer_sk IS NOT NULL
    UNION
    SELECT customer_id, linked FROM reach JOIN links USING (account)
)
SELECT customer_id, min(account) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
