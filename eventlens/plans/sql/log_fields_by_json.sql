-- date, country and area of marked lines read from the JSON payload.
WITH l AS (
  SELECT line_id, any_value(value) AS value FROM app_log WHERE strpos(value, 'content:{') >= 2 GROUP BY line_id
), p AS (
  SELECT line_id, value, substr(value, strpos(value, 'content:{') + 8) AS payload FROM l
), j AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS obj FROM p
)
SELECT line_id, left(value, 10) AS date, json_extract_string(payload, '$.country') AS country, json_extract_string(payload, '$.area') AS area
FROM j WHERE obj AND json_type(payload, '$.country') = 'VARCHAR' AND json_type(payload, '$.area') = 'VARCHAR'
