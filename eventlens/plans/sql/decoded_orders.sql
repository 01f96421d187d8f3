-- Order records decoded by the declared schema (records that fail to decode are left out).
WITH rec AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), f AS (
  SELECT *,
    CASE WHEN obj THEN json_type(value, '$.orderId') END AS t_o, CASE WHEN obj THEN json_extract_string(value, '$.orderId') END AS s_o,
    CASE WHEN obj THEN json_type(value, '$.goodsId') END AS t_g, CASE WHEN obj THEN json_extract_string(value, '$.goodsId') END AS s_g,
    CASE WHEN obj THEN json_type(value, '$.userId') END AS t_u, CASE WHEN obj THEN json_extract_string(value, '$.userId') END AS s_u
  FROM j
), d AS (
  SELECT recv_seq, obj,
    CASE WHEN obj THEN json_extract_string(value, '$.payTime') END AS payTime,
    try_cast(s_o AS BIGINT) AS orderId, try_cast(s_g AS INTEGER) AS goodsId, try_cast(s_u AS INTEGER) AS userId,
    CASE WHEN obj THEN try_cast(json_extract(value, '$.amount')::VARCHAR AS DECIMAL(23,10)) END AS amount,
    CASE WHEN obj THEN json_extract_string(value, '$.address') END AS address,
    (t_o IS NULL OR t_o = 'NULL' OR (t_o IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_o, '-?[0-9]+') AND try_cast(s_o AS BIGINT) IS NOT NULL))
    AND (t_g IS NULL OR t_g = 'NULL' OR (t_g IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_g, '-?[0-9]+') AND try_cast(s_g AS INTEGER) IS NOT NULL))
    AND (t_u IS NULL OR t_u = 'NULL' OR (t_u IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_u, '-?[0-9]+') AND try_cast(s_u AS INTEGER) IS NOT NULL)) AS ids_ok
  FROM f
)
SELECT recv_seq, payTime, orderId, goodsId, userId, amount, address FROM d WHERE obj AND ids_ok
