-- Running total per key and the length of the key's history of totals.
WITH d AS (
  SELECT * FROM area_deltas WHERE area_key IS NOT NULL AND delta IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
)
SELECT seq, area_key, sum(delta) OVER w::BIGINT AS total, count(*) OVER w AS history_len
FROM d WINDOW w AS (PARTITION BY area_key ORDER BY seq ROWS UNBOUNDED PRECEDING)
