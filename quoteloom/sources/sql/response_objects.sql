-- The objects in the first usable response to each request.
-- uses: classified_responses
WITH chosen AS (
    SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS objects
    FROM classified_responses
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY feed, run_id, page ORDER BY response_id) = 1
)
SELECT feed, run_id, page,
    CAST(generate_subscripts(objects, 1) AS INTEGER) AS position, unnest(objects) AS object
FROM chosen
