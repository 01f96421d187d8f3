-- Running total per key and task index (map entry).
WITH d AS (
  SELECT * FROM area_deltas WHERE area_key IS NOT NULL AND delta IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
)
SELECT seq, area_key, task_index, sum(delta) OVER (PARTITION BY area_key, task_index ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS total FROM d
