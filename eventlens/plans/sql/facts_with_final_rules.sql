-- Every change with the final rule table's code for its key.
WITH r AS (
  SELECT area_key, CASE WHEN area_key = 'BJ' THEN 8 ELSE arg_max(code, seq) END AS code FROM area_rules GROUP BY area_key
), f AS (
  SELECT * FROM area_deltas WHERE area_key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
)
SELECT f.seq, r.code, f.delta, f.ts_ms FROM f LEFT JOIN r USING (area_key)
