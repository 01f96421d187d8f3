-- payTime cut at its first dot; records without a dot give no row.
WITH rec AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), p AS (
  SELECT recv_seq, CASE WHEN json_type(value, '$.payTime') = 'VARCHAR' THEN json_extract_string(value, '$.payTime') END AS payTime
  FROM j WHERE obj
)
SELECT recv_seq, payTime, split_part(payTime, '.', 1) AS pay_second FROM p WHERE strpos(payTime, '.') > 0
