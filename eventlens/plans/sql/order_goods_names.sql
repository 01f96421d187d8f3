-- Product name of each order whose goodsId is an integer, integer text, missing or null.
WITH rec AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), f AS (
  SELECT recv_seq, json_type(value, '$.goodsId') AS t_g, json_extract_string(value, '$.goodsId') AS s_g FROM j WHERE obj
)
SELECT recv_seq, try_cast(s_g AS INTEGER) AS goodsId,
  CASE try_cast(s_g AS INTEGER) WHEN 0 THEN '蛋糕' WHEN 1 THEN '鲜花' WHEN 2 THEN '生鲜' END AS goodsName
FROM f
WHERE t_g IS NULL OR t_g = 'NULL' OR (t_g IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_g, '-?[0-9]+') AND try_cast(s_g AS INTEGER) IS NOT NULL)
