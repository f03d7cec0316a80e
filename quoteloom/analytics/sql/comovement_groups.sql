-- uses: return_correlations
WITH RECURSIVE edges AS (
    SELECT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS other FROM return_correlations
), reached AS (
    SELECT id, id AS member FROM edges
    UNION
    SELECT reached.id, edges.other FROM reached JOIN edges ON edges.id = reached.member
)
SELECT id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE edges.id = reached.id) AS links
FROM reached
GROUP BY id
