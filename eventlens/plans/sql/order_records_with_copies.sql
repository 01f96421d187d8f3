-- Distinct order records with the number of input rows that carried each.
SELECT topic_partition, partition_offset, any_value(recv_seq) AS recv_seq, any_value(record_time) AS record_time,
  any_value(value) AS value, count(*) AS copies
FROM order_log GROUP BY topic_partition, partition_offset
