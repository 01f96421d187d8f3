-- The case topic copied to a table: one row per distinct record, columns unchanged.
SELECT recv_seq, topic_partition, partition_offset, record_time, value FROM case_log
QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
