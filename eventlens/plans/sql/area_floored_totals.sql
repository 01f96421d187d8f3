-- Running total per key that never drops below zero: S - min(0, running min of S).
WITH d AS (
  SELECT * FROM area_deltas WHERE area_key IS NOT NULL AND delta IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
), s AS (
  SELECT *, sum(delta) OVER (PARTITION BY area_key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s FROM d
)
SELECT seq, area_key, delta, (s - least(0, min(s) OVER (PARTITION BY area_key ORDER BY seq ROWS UNBOUNDED PRECEDING)))::BIGINT AS total FROM s
