-- Marked lines where the JSON reading and the fixed-offset reading disagree.
WITH l AS (
  SELECT line_id, any_value(value) AS value FROM app_log WHERE strpos(value, 'content:{') >= 2 GROUP BY line_id
), p AS (
  SELECT line_id, value, substr(value, strpos(value, 'content:{') + 8) AS payload,
    strpos(value, 'country') - 1 AS c, strpos(value, 'area') - 1 AS a, length(value) AS n FROM l
), j AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                 AND json_type(payload, '$.country') = 'VARCHAR' AND json_type(payload, '$.area') = 'VARCHAR' ELSE false END AS jok,
    c >= 0 AND a >= 0 AND n >= 10 AND c + 10 <= a - 3 AND a - 3 <= n AND a + 7 <= n - 2 AS pok
  FROM p
), r AS (
  SELECT line_id,
    CASE WHEN jok THEN json_extract_string(payload, '$.country') END AS json_country,
    CASE WHEN jok THEN json_extract_string(payload, '$.area') END AS json_area,
    CASE WHEN pok THEN substr(value, c + 11, (a - 3) - (c + 10)) END AS pos_country,
    CASE WHEN pok THEN substr(value, a + 8, (n - 2) - (a + 7)) END AS pos_area
  FROM j
)
SELECT * FROM r WHERE json_country IS DISTINCT FROM pos_country OR json_area IS DISTINCT FROM pos_area
