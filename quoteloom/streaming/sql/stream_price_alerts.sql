-- uses: usable_quotes
WITH kept AS (
    FROM usable_quotes
    QUALIFY row_number() OVER (PARTITION BY id, run_id ORDER BY last_updated DESC, quote_id) = 1
), accepted AS (
    FROM kept this
    WHERE NOT EXISTS (
        FROM kept WHERE id = this.id AND run_id < this.run_id AND last_updated >= this.last_updated
    )
)
SELECT run_id, id, last_updated, lag(last_updated) OVER by_run AS previous_time,
    price, lag(price) OVER by_run AS previous_price, 100 * (price / previous_price - 1) AS change_pct
FROM accepted
WINDOW by_run AS (PARTITION BY id ORDER BY run_id)
QUALIFY abs(change_pct) >= 5
