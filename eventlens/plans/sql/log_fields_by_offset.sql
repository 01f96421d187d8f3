-- date, country and area of marked lines cut at the fixed character offsets.
WITH l AS (
  SELECT line_id, any_value(value) AS value FROM app_log WHERE strpos(value, 'content:{') >= 2 GROUP BY line_id
), o AS (
  SELECT line_id, value, strpos(value, 'country') - 1 AS c, strpos(value, 'area') - 1 AS a, length(value) AS n FROM l
)
SELECT line_id, left(value, 10) AS date, substr(value, c + 11, (a - 3) - (c + 10)) AS country, substr(value, a + 8, (n - 2) - (a + 7)) AS area
FROM o
WHERE c >= 0 AND a >= 0 AND n >= 10 AND c + 10 <= a - 3 AND a - 3 <= n AND a + 7 <= n - 2
