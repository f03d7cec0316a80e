WITH polled AS (
    FROM market_quotes
    WHERE id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL AND image IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, run_id ORDER BY quote_id) = 1
), versions AS (
    SELECT id, symbol, name, image, min(run_id) AS valid_from_run, count(*) AS polls
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id)
            - row_number() OVER (PARTITION BY id, symbol, name, image ORDER BY run_id) AS spell
        FROM polled
    )
    GROUP BY id, symbol, name, image, spell
)
SELECT id, CAST(row_number() OVER in_order AS INTEGER) AS version, symbol, name, image,
    valid_from_run, lead(valid_from_run) OVER in_order AS valid_to_run, polls
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from_run)
