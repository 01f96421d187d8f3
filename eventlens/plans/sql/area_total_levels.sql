-- Risk level of each key's running total.
WITH d AS (
  SELECT * FROM area_deltas WHERE area_key IS NOT NULL AND delta IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
), t AS (
  SELECT seq, area_key, sum(delta) OVER (PARTITION BY area_key ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS total FROM d
)
SELECT seq, area_key, total, CASE WHEN total > 50 THEN 2 WHEN total > 10 THEN 1 ELSE 0 END AS level FROM t
