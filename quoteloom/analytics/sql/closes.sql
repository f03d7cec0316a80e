-- uses: ticks
SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY last_updated DESC) = 1
