-- Rows of complete groups of ten per shard (task index mod 2), tagged with the shard.
WITH d AS (
  SELECT *, CAST(task_index % 2 AS INTEGER) AS shard FROM area_deltas QUALIFY row_number() OVER (PARTITION BY seq) = 1
), n AS (
  SELECT *, row_number() OVER (PARTITION BY shard ORDER BY seq) AS rn, count(*) OVER (PARTITION BY shard) AS cnt FROM d
)
SELECT seq, shard, area_key, delta, (rn - 1) // 10 + 1 AS group_no FROM n WHERE (rn - 1) // 10 + 1 <= cnt // 10
