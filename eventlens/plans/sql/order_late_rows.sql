-- Orders the sales stream drops as late, with the watermark and how far it passed the window end.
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
    CASE WHEN regexp_full_match(pt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') THEN try_cast(pt AS TIMESTAMP) END AS rt,
    obj
    AND (t_o IS NULL OR t_o = 'NULL' OR (t_o IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_o, '-?[0-9]+') AND try_cast(s_o AS BIGINT) IS NOT NULL))
    AND (t_g IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_g, '-?[0-9]+') AND try_cast(s_g AS INTEGER) IS NOT NULL)
    AND (t_u IS NULL OR t_u = 'NULL' OR (t_u IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_u, '-?[0-9]+') AND try_cast(s_u AS INTEGER) IS NOT NULL)) AS ok
  FROM f
), v AS (
  SELECT *, coalesce(ok AND rt IS NOT NULL, false) AS valid FROM d
), c AS (
  SELECT *, max(CASE WHEN valid THEN epoch_ms(rt) END) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm_ms,
    (epoch_ms(rt) // 5000) * 5000 AS ws_ms
  FROM v
)
SELECT recv_seq, goodsId, rt AT TIME ZONE 'UTC' AS rt, to_timestamp(0) + to_milliseconds(ws_ms) AS window_start,
  to_timestamp(0) + to_milliseconds(wm_ms) AS watermark, wm_ms - (ws_ms + 5000) AS lag_ms
FROM c WHERE valid AND ws_ms + 5000 <= wm_ms
