-- Lines per country and area, numbered by country then area.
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
SELECT CAST(row_number() OVER (ORDER BY country, area) AS INTEGER) AS id, country, area, count, country AS cty FROM g
