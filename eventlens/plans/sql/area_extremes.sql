-- Running min and max change per key, with the earliest arrival holding each.
WITH d AS (
  SELECT * FROM area_deltas WHERE area_key IS NOT NULL AND delta IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
), m AS (
  SELECT seq, area_key,
    min(delta) OVER w AS min_delta, max(delta) OVER w AS max_delta
  FROM d WINDOW w AS (PARTITION BY area_key ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
SELECT m.seq, m.area_key, m.min_delta, m.max_delta,
  (SELECT min(x.seq) FROM d x WHERE x.area_key = m.area_key AND x.seq <= m.seq AND x.delta = m.min_delta) AS min_seq,
  (SELECT min(x.seq) FROM d x WHERE x.area_key = m.area_key AND x.seq <= m.seq AND x.delta = m.max_delta) AS max_seq
FROM m
