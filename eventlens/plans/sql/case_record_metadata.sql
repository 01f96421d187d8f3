-- Metadata and UTF-8 size of each distinct case record.
SELECT 'case' AS topic, recv_seq, topic_partition, partition_offset, record_time, CAST(octet_length(encode(value)) AS INTEGER) AS value_bytes, value
FROM case_log
QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
