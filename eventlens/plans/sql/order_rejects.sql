-- Every order record that cannot be decoded, with the first failing reason.
WITH o AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), oj AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM o
), of AS (
  SELECT *,
    CASE WHEN obj THEN json_type(value, '$.orderId') END AS t_o, CASE WHEN obj THEN json_extract_string(value, '$.orderId') END AS s_o,
    CASE WHEN obj THEN json_type(value, '$.goodsId') END AS t_g, CASE WHEN obj THEN json_extract_string(value, '$.goodsId') END AS s_g,
    CASE WHEN obj THEN json_type(value, '$.userId') END AS t_u, CASE WHEN obj THEN json_extract_string(value, '$.userId') END AS s_u,
    CASE WHEN obj AND json_type(value, '$.payTime') = 'VARCHAR' THEN json_extract_string(value, '$.payTime') END AS pt
  FROM oj
), od AS (
  SELECT *,
    (t_o IS NULL OR t_o = 'NULL' OR (t_o IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_o, '-?[0-9]+') AND try_cast(s_o AS BIGINT) IS NOT NULL))
    AND (t_g IS NULL OR t_g = 'NULL' OR (t_g IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_g, '-?[0-9]+') AND try_cast(s_g AS INTEGER) IS NOT NULL))
    AND (t_u IS NULL OR t_u = 'NULL' OR (t_u IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_u, '-?[0-9]+') AND try_cast(s_u AS INTEGER) IS NOT NULL)) AS ids_ok,
    t_g IS NOT NULL AND t_g <> 'NULL' AS has_goods,
    regexp_full_match(pt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') AND try_cast(pt AS TIMESTAMP) IS NOT NULL AS time_ok
  FROM of
), r AS (
  SELECT topic_partition, partition_offset, recv_seq,
    CASE WHEN NOT obj THEN 'not_json' WHEN NOT ids_ok THEN 'bad_id' WHEN NOT has_goods THEN 'no_goods'
         WHEN NOT coalesce(time_ok, false) THEN 'bad_time' END AS reason, value
  FROM od
)
SELECT * FROM r WHERE reason IS NOT NULL
