-- What customers buy after each product, and how long they wait.
WITH o AS (
  SELECT * FROM order_log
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
), k AS (
  SELECT recv_seq, topic_partition, partition_offset, CAST(pt AS TIMESTAMP) AS paid,
    CAST(s_o AS BIGINT) AS order_id, CAST(s_g AS INTEGER) AS goods, CAST(s_u AS INTEGER) AS buyer
  FROM od WHERE obj AND ids_ok AND has_goods AND time_ok AND t_u IS NOT NULL AND t_u <> 'NULL'
), once AS (
  SELECT * FROM k QUALIFY row_number() OVER (
    PARTITION BY order_id, CASE WHEN order_id IS NULL THEN (topic_partition, partition_offset) END
    ORDER BY recv_seq, topic_partition, partition_offset) = 1
), turns AS (
  SELECT goods, paid, lead(goods) OVER w AS next_goods, lead(paid) OVER w AS next_paid FROM once
  WINDOW w AS (PARTITION BY buyer ORDER BY paid, recv_seq, topic_partition, partition_offset)
)
SELECT goods AS goodsId, next_goods AS next_goodsId, count(*) AS orders,
  avg(epoch_us(next_paid) - epoch_us(paid)) / 1000000 AS mean_wait_s
FROM turns GROUP BY goods, next_goods
