-- Each area's change within every hour and its total at the hour's end.
WITH r AS (
  SELECT DISTINCT seq, area_key, delta, date_trunc('hour', epoch_ms(ts_ms)) AS h
  FROM area_deltas WHERE area_key IS NOT NULL AND delta IS NOT NULL
), hours AS (
  SELECT unnest(generate_series((SELECT min(h) FROM r), (SELECT max(h) FROM r), INTERVAL 1 HOUR)) AS h
), g AS (
  SELECT a.area_key, hours.h, coalesce(sum(r.delta), 0) AS change
  FROM (SELECT DISTINCT area_key FROM r) a CROSS JOIN hours LEFT JOIN r ON r.area_key = a.area_key AND r.h = hours.h
  GROUP BY a.area_key, hours.h
)
SELECT area_key, h AS hour_start, change, sum(change) OVER (PARTITION BY area_key ORDER BY h) AS total FROM g
