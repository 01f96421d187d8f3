-- Every change of a city's risk level, judged by its reports of the last 24 hours.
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
), moments AS (
  SELECT city_code, record_time AS t FROM v UNION SELECT city_code, record_time + INTERVAL 24 HOUR FROM v
), totals AS (
  SELECT m.city_code, m.t, coalesce(sum(v.n), 0) AS total
  FROM moments m LEFT JOIN v ON v.city_code = m.city_code AND v.record_time <= m.t AND v.record_time > m.t - INTERVAL 24 HOUR
  WHERE m.t <= (SELECT max(record_time) FROM v) GROUP BY m.city_code, m.t
), levels AS (
  SELECT *, CASE WHEN total > 50 THEN 2 WHEN total > 10 THEN 1 ELSE 0 END AS level FROM totals
), steps AS (
  SELECT *, lag(level, 1, 0) OVER (PARTITION BY city_code ORDER BY t) AS previous_level FROM levels
)
SELECT city_code, t AS changed_at, previous_level, level, total FROM steps WHERE level <> previous_level
