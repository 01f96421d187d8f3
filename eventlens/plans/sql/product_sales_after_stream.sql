-- The product sales table after upserting each product's latest on-time window.
WITH rec AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), f AS (
  SELECT *,
    CASE WHEN obj THEN json_type(value, '$.orderId') END AS t_o, CASE WHEN obj THEN json_extract_string(value, '$.orderId') END AS s_o,
    CASE WHEN obj THEN json_type(value, '$.goodsId') END AS t_g, CASE WHEN obj THEN json_extract_string(value, '$.goodsId') END AS s_g,
    CASE WHEN obj THEN json_type(value, '$.userId') END AS t_u, CASE WHEN obj THEN json_extract_string(value, '$.userId') END AS s_u,
    CASE WHEN obj AND json_type(value, '$.payTime') = 'VARCHAR' THEN json_extract_string(value, '$.payTime') END AS pt
  FROM j
), d AS (
  SELECT recv_seq, try_cast(s_g AS INTEGER) AS goodsId,
    CASE WHEN obj THEN try_cast(json_extract(value, '$.amount')::VARCHAR AS DECIMAL(23,10)) END AS amount,
    CASE WHEN regexp_full_match(pt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') THEN try_cast(pt AS TIMESTAMP) END AS rt,
    obj
    AND (t_o IS NULL OR t_o = 'NULL' OR (t_o IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_o, '-?[0-9]+') AND try_cast(s_o AS BIGINT) IS NOT NULL))
    AND (t_g IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_g, '-?[0-9]+') AND try_cast(s_g AS INTEGER) IS NOT NULL)
    AND (t_u IS NULL OR t_u = 'NULL' OR (t_u IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_u, '-?[0-9]+') AND try_cast(s_u AS INTEGER) IS NOT NULL)) AS ok
  FROM f
), v AS (
  SELECT recv_seq, goodsId, amount, rt, ok AND rt IS NOT NULL AS valid FROM d
), c AS (
  SELECT *, max(CASE WHEN valid THEN epoch_ms(rt) END) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms,
    (epoch_ms(rt) // 5000) * 5000 AS ws_ms
  FROM v
), w AS (
SELECT CAST(goodsId AS BIGINT) AS goodsId,
  CASE goodsId WHEN 0 THEN '蛋糕' WHEN 1 THEN '鲜花' WHEN 2 THEN '生鲜' END AS goodsName,
  CAST(sum(amount) AS DECIMAL(23,10)) AS amount,
  to_timestamp(0) + to_milliseconds(ws_ms) AS rowtime
FROM c
WHERE valid AND NOT coalesce(ws_ms + 5000 <= clock_ms - 2000, false)
GROUP BY goodsId, ws_ms
)
, latest AS (
  SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY goodsId ORDER BY rowtime DESC) = 1
)
SELECT coalesce(l.goodsId, g.goodsId) AS goodsId,
  CASE WHEN l.goodsId IS NOT NULL THEN l.goodsName ELSE g.goodsName END AS goodsName,
  CASE WHEN l.goodsId IS NOT NULL THEN l.amount ELSE g.amount END AS amount,
  CASE WHEN l.goodsId IS NOT NULL THEN l.rowtime ELSE g.rowtime END AS rowtime
FROM goods_sale_current g FULL OUTER JOIN latest l ON g.goodsId = l.goodsId
