-- Plain revenue per product and 5 s window over all decodable orders, no lateness rule.
WITH rec AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), f AS (
  SELECT *,
    CASE WHEN obj THEN json_type(value, '$.goodsId') END AS t_g, CASE WHEN obj THEN json_extract_string(value, '$.goodsId') END AS s_g,
    CASE WHEN obj AND json_type(value, '$.payTime') = 'VARCHAR' THEN json_extract_string(value, '$.payTime') END AS pt
  FROM j
), d AS (
  SELECT try_cast(s_g AS INTEGER) AS goodsId,
    CASE WHEN obj THEN try_cast(json_extract(value, '$.amount')::VARCHAR AS DECIMAL(23,10)) END AS amount,
    CASE WHEN regexp_full_match(pt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') THEN try_cast(pt AS TIMESTAMP) END AS rt,
    obj AND t_g IN ('UBIGINT','BIGINT','VARCHAR') AND regexp_full_match(s_g, '-?[0-9]+') AND try_cast(s_g AS INTEGER) IS NOT NULL AS ok
  FROM f
)
SELECT goodsId, to_timestamp(0) + to_milliseconds((epoch_ms(rt) // 5000) * 5000) AS window_start,
  CAST(sum(amount) AS DECIMAL(33,10)) AS amount, count(*) AS orders
FROM d WHERE ok AND rt IS NOT NULL
GROUP BY 1, 2
