-- Accumulator result (key, running count) after every row.
WITH d AS (
  SELECT * FROM area_deltas WHERE area_key IS NOT NULL AND delta IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
)
SELECT seq, area_key AS result_key, sum(delta) OVER (PARTITION BY area_key ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS result_value FROM d
