-- The serving table after exporting the busiest country's statistics (upsert on country, area).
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
), s AS (
  SELECT CAST(row_number() OVER (ORDER BY country, area) AS INTEGER) AS id, country, area, count FROM g
), busiest AS (
  SELECT country FROM g GROUP BY country ORDER BY sum(count) DESC, country ASC LIMIT 1
), e AS (
  SELECT s.* FROM s JOIN busiest USING (country)
)
SELECT CASE WHEN e.country IS NOT NULL THEN e.id ELSE t.id END AS id,
  coalesce(e.country, t.country) AS country, coalesce(e.area, t.area) AS area,
  CASE WHEN e.country IS NOT NULL THEN e.count ELSE t.count END AS count
FROM area_stats_current t FULL OUTER JOIN e ON t.country = e.country AND t.area = e.area
