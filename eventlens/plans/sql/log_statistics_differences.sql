-- Areas whose count in the serving table differs from the logs.
WITH l AS (
  SELECT line_id, any_value(value) AS value FROM app_log WHERE strpos(value, 'content:{') >= 2 GROUP BY line_id
), p AS (
  SELECT *, substr(value, strpos(value, 'content:{') + 8) AS payload FROM l
), j AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.country') = 'VARCHAR' AND json_type(payload, '$.area') = 'VARCHAR' ELSE false END AS ok
  FROM p
), g AS (
  SELECT json_extract_string(payload, '$.country') AS country, json_extract_string(payload, '$.area') AS area, count(*) AS count
  FROM j WHERE ok GROUP BY 1, 2
)
SELECT country, area, CASE WHEN s.count IS NULL THEN 'missing' WHEN g.count IS NULL THEN 'vanished' ELSE 'outdated' END AS status,
  g.count AS log_count, s.count AS served_count
FROM g FULL JOIN area_stats_current s USING (country, area) WHERE g.count IS DISTINCT FROM s.count
