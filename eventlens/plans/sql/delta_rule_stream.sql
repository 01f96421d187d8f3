-- Changes and rules mapped into one stream of one shape.
SELECT seq, 'delta' AS kind, area_key, delta AS value, ts_ms FROM area_deltas
UNION ALL
SELECT seq, 'rule' AS kind, area_key, code AS value, ts_ms FROM area_rules
