-- uses: response_objects
WITH records AS (
    SELECT * FROM response_objects WHERE feed = 'market'
), members AS (
    SELECT run_id, member.key AS field, lower(member.type) AS kind
    FROM records, json_each(object) member
    QUALIFY row_number() OVER (PARTITION BY run_id, page, position, member.key ORDER BY member.id DESC) = 1
)
SELECT field,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE kind END AS json_type,
    count(*) AS records, count(*) / (SELECT count(*) FROM records) AS share,
    min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM members
GROUP BY field, json_type
