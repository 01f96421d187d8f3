-- Hours in which a city's cases exceed the mean of its last 24 hours by over 3 standard deviations.
WITH rec AS (
  SELECT * FROM case_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), d AS (
  SELECT record_time,
    CASE WHEN json_type(value, '$.city_code') = 'NULL' THEN 'null' ELSE json_extract_string(value, '$.city_code') END AS city_code,
    json_type(value, '$.count') AS t_c, json_extract_string(value, '$.count') AS s_c,
    json_type(value, '$.timestamp') AS t_t, json_extract_string(value, '$.timestamp') AS s_t
  FROM j WHERE obj AND json_exists(value, '$.city_code') AND json_exists(value, '$.count') AND json_exists(value, '$.timestamp')
), v AS (
  SELECT city_code, record_time,
    CASE WHEN t_c = 'BOOLEAN' THEN (CASE WHEN s_c = 'true' THEN 1 ELSE 0 END)
         WHEN t_c IN ('UBIGINT', 'BIGINT') THEN try_cast(s_c AS INTEGER)
         WHEN t_c IN ('DOUBLE', 'VARCHAR') THEN coalesce(try_cast(trunc(try_cast(s_c AS DOUBLE)) AS INTEGER), 0)
         ELSE 0 END AS n
  FROM d
), hourly AS (
  SELECT city_code, date_trunc('hour', record_time) AS h, sum(n) AS total FROM v GROUP BY ALL
), span AS (
  SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM hourly
), filled AS (
  SELECT c.city_code, s.h, CAST(coalesce(t.total, 0) AS HUGEINT) AS total
  FROM (SELECT DISTINCT city_code FROM hourly) c CROSS JOIN span s LEFT JOIN hourly t ON t.city_code = c.city_code AND t.h = s.h
), rated AS (
  SELECT *, count(*) OVER w AS n, sum(total) OVER w AS s, sum(total * total) OVER w AS q FROM filled
  WINDOW w AS (PARTITION BY city_code ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT city_code, h AS hour_start, CAST(total AS BIGINT) AS total, CAST(s AS DOUBLE) / 24 AS expected
FROM rated WHERE n = 24 AND 24 * total > s AND (24 * total - s) * (24 * total - s) > 9 * (24 * q - s * s)
