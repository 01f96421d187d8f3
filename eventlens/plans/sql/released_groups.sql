-- Rows of complete groups of ten per task, in arrival order.
WITH d AS (
  SELECT * FROM area_deltas QUALIFY row_number() OVER (PARTITION BY seq) = 1
), n AS (
  SELECT *, row_number() OVER (PARTITION BY task_index ORDER BY seq) AS rn, count(*) OVER (PARTITION BY task_index) AS cnt FROM d
)
SELECT seq, task_index, area_key, delta, (rn - 1) // 10 + 1 AS group_no FROM n WHERE (rn - 1) // 10 + 1 <= cnt // 10
