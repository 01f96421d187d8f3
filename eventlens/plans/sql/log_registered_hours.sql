-- Landed lines per arrival hour, when every landed hour is registered.
WITH l AS (
  SELECT line_id, any_value(value) AS value, any_value(received_at) AS received_at FROM app_log
  WHERE strpos(value, 'content:{') >= 2 GROUP BY line_id
), p AS (
  SELECT *, substr(value, strpos(value, 'content:{') + 8) AS payload FROM l
), j AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.country') = 'VARCHAR' AND json_type(payload, '$.area') = 'VARCHAR' ELSE false END AS ok
  FROM p
)
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d%H') AS partdate, count(*) AS landed_rows FROM j WHERE ok GROUP BY 1
