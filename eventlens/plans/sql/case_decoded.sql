-- Case reports decoded with lenient coercion; reports lacking a field are left out.
WITH rec AS (
  SELECT * FROM case_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), d AS (
  SELECT recv_seq,
    CASE WHEN json_type(value, '$.city_code') = 'NULL' THEN 'null' ELSE json_extract_string(value, '$.city_code') END AS city_code,
    json_type(value, '$.count') AS t_c, json_extract_string(value, '$.count') AS s_c,
    json_type(value, '$.timestamp') AS t_t, json_extract_string(value, '$.timestamp') AS s_t
  FROM j WHERE obj AND json_exists(value, '$.city_code') AND json_exists(value, '$.count') AND json_exists(value, '$.timestamp')
)
SELECT recv_seq, city_code,
  CASE WHEN t_c = 'BOOLEAN' THEN (CASE WHEN s_c = 'true' THEN 1 ELSE 0 END)
       WHEN t_c IN ('UBIGINT', 'BIGINT') THEN try_cast(s_c AS INTEGER)
       WHEN t_c IN ('DOUBLE', 'VARCHAR') THEN coalesce(try_cast(trunc(try_cast(s_c AS DOUBLE)) AS INTEGER), 0)
       ELSE 0 END AS count,
  CASE WHEN t_t = 'BOOLEAN' THEN (CASE WHEN s_t = 'true' THEN 1 ELSE 0 END)
       WHEN t_t IN ('UBIGINT', 'BIGINT') THEN try_cast(s_t AS BIGINT)
       WHEN t_t IN ('DOUBLE', 'VARCHAR') THEN coalesce(try_cast(trunc(try_cast(s_t AS DOUBLE)) AS BIGINT), 0)
       ELSE 0 END AS timestamp
FROM d
