-- Order and case records in one stream, every row kept.
SELECT 'order' AS topic, recv_seq, topic_partition, partition_offset, record_time, value FROM order_log
UNION ALL
SELECT 'case' AS topic, recv_seq, topic_partition, partition_offset, record_time, value FROM case_log
