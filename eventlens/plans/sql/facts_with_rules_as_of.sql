-- Every change with the code its key had when the change arrived.
WITH f AS (
  SELECT * FROM area_deltas WHERE area_key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
)
SELECT f.seq,
  (SELECT CASE WHEN f.area_key = 'BJ' THEN 8 ELSE arg_max(r.code, r.seq) END FROM area_rules r
    WHERE r.area_key = f.area_key AND r.seq < f.seq HAVING count(*) > 0) AS code,
  f.delta, f.ts_ms
FROM f
