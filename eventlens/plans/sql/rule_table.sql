-- Latest code per key from the rule stream; key BJ always maps to 8.
SELECT area_key, CASE WHEN area_key = 'BJ' THEN 8 ELSE arg_max(code, seq) END AS code FROM area_rules GROUP BY area_key
