-- Running total per key that restarts after 60 s or more of silence (in arrival order).
WITH d AS (
  SELECT * FROM area_deltas WHERE area_key IS NOT NULL AND delta IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
), f AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER (PARTITION BY area_key ORDER BY seq) IS NULL
                   OR ts_ms - lag(ts_ms) OVER (PARTITION BY area_key ORDER BY seq) >= 60000 THEN 1 ELSE 0 END AS restart FROM d
), g AS (
  SELECT *, sum(restart) OVER (PARTITION BY area_key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg FROM f
)
SELECT seq, area_key, delta, sum(delta) OVER (PARTITION BY area_key, seg ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS total FROM g
