-- Sliding 10 s / 5 s city windows of the risk stream with bounds, sum, level and last payload time.
WITH rec AS (
  SELECT * FROM case_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), d AS (
  SELECT recv_seq, record_time,
    CASE WHEN obj THEN json_exists(value, '$.city_code') AND json_exists(value, '$.count') AND json_exists(value, '$.timestamp') ELSE false END AS valid,
    CASE WHEN obj THEN CASE WHEN json_type(value, '$.city_code') = 'NULL' THEN 'null' ELSE json_extract_string(value, '$.city_code') END END AS city_code,
    CASE WHEN obj THEN json_type(value, '$.count') END AS t_c, CASE WHEN obj THEN json_extract_string(value, '$.count') END AS s_c,
    CASE WHEN obj THEN json_type(value, '$.timestamp') END AS t_t, CASE WHEN obj THEN json_extract_string(value, '$.timestamp') END AS s_t
  FROM j
), v AS (
  SELECT recv_seq, record_time, coalesce(valid, false) AS valid, city_code,
    CASE WHEN t_c = 'BOOLEAN' THEN (CASE WHEN s_c = 'true' THEN 1 ELSE 0 END)
         WHEN t_c IN ('UBIGINT', 'BIGINT') THEN try_cast(s_c AS INTEGER)
         WHEN t_c IN ('DOUBLE', 'VARCHAR') THEN coalesce(try_cast(trunc(try_cast(s_c AS DOUBLE)) AS INTEGER), 0)
         ELSE 0 END AS cnt,
    CASE WHEN t_t = 'BOOLEAN' THEN (CASE WHEN s_t = 'true' THEN 1 ELSE 0 END)
         WHEN t_t IN ('UBIGINT', 'BIGINT') THEN try_cast(s_t AS BIGINT)
         WHEN t_t IN ('DOUBLE', 'VARCHAR') THEN coalesce(try_cast(trunc(try_cast(s_t AS DOUBLE)) AS BIGINT), 0)
         ELSE 0 END AS ts
  FROM d
), c AS (
  SELECT *, max(CASE WHEN valid THEN epoch_ms(record_time) END) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms,
    (epoch_ms(record_time) // 5000) * 5000 AS s0
  FROM v
), m AS (
  SELECT c.*, s0 - k * 5000 AS ws FROM c, (SELECT unnest([0, 1]) AS k) WHERE valid
), ontime AS (
  SELECT * FROM m WHERE NOT coalesce(ws + 10000 <= clock_ms - 3000, false)
)
SELECT city_code, to_timestamp(0) + to_milliseconds(ws) AS window_start, to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
  sum(cnt) AS total,
  CASE WHEN sum(cnt) > 50 THEN 2 WHEN sum(cnt) > 10 THEN 1 ELSE 0 END AS level,
  arg_max(ts, recv_seq) AS timestamp
FROM ontime GROUP BY city_code, ws
