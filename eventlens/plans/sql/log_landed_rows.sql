-- Kept log lines as landed rows, foldered by arrival hour.
WITH l AS (
  SELECT line_id, any_value(value) AS value, any_value(received_at) AS received_at FROM app_log
  WHERE strpos(value, 'content:{') >= 2 GROUP BY line_id
), p AS (
  SELECT *, substr(value, strpos(value, 'content:{') + 8) AS payload FROM l
), j AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.country') = 'VARCHAR' AND json_type(payload, '$.area') = 'VARCHAR' ELSE false END AS ok
  FROM p
), f AS (
  SELECT line_id, strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS partdate, left(value, 10) AS date,
    json_extract_string(payload, '$.country') AS country, json_extract_string(payload, '$.area') AS area
  FROM j WHERE ok
)
SELECT line_id, partdate, date, country, area, date || ',' || country || ',' || area AS line FROM f
