-- Every response of both feeds with its outcome.
WITH responses AS (
    SELECT 'market' AS feed, * FROM market_pages
    UNION ALL BY NAME
    SELECT 'fx' AS feed, * FROM fx_responses
), parsed AS (
    SELECT *, CAST(if(json_valid(body), body, NULL) AS JSON) AS document FROM responses
)
SELECT *,
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status <> 200 THEN 'http_error'
        WHEN document IS NULL THEN 'malformed'
        WHEN CAST(json(document) AS VARCHAR) IN ('[]', '{}') THEN 'empty'
        WHEN list_distinct(json_type(document, '$[*]')) = ['OBJECT'] THEN 'ok'
        WHEN json_type(document) = 'OBJECT' AND feed = 'fx' THEN 'ok'
        ELSE 'wrong_shape'
    END AS outcome
FROM parsed
