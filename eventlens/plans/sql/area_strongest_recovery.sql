WITH changes AS (
  SELECT DISTINCT ON (seq) area_key, seq, ts_ms, delta FROM area_deltas WHERE area_key IS NOT NULL AND delta IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER w AS place, CAST(sum(delta) OVER w AS BIGINT) AS total
  FROM changes WINDOW w AS (PARTITION BY area_key ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING)),
peaks AS (  -- for every row as the last of a stretch: the highest total before any row up to it, the earliest of equals
  SELECT *, max({'total': total - delta, 'back': -place}) OVER (
    PARTITION BY area_key ORDER BY place ROWS UNBOUNDED PRECEDING) AS peak FROM placed),
best AS (
  SELECT *, peak.total - total AS fall, -peak.back AS start FROM peaks
  QUALIFY row_number() OVER (PARTITION BY area_key ORDER BY peak.total - total DESC, -peak.back, place) = 1)
SELECT best.area_key, s.seq AS first_seq, best.seq AS last_seq, best.place - best.start + 1 AS changes, best.fall
FROM best JOIN placed s ON s.area_key = best.area_key AND s.place = best.start WHERE best.fall > 0
