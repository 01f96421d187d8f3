-- Event time of each order record parsed from its payTime text.
WITH rec AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), p AS (
  SELECT recv_seq, CASE WHEN json_type(value, '$.payTime') = 'VARCHAR' THEN json_extract_string(value, '$.payTime') END AS payTime
  FROM j WHERE obj
)
SELECT recv_seq, payTime,
  CASE WHEN regexp_full_match(payTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?') THEN try_cast(payTime AS TIMESTAMP) END AT TIME ZONE 'UTC' AS rt
FROM p
