-- Window memberships of case reports that the risk stream drops as late.
WITH rec AS (
  SELECT * FROM case_log
  QUALIFY row_number() OVER (PARTITION BY topic_partition, partition_offset ORDER BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), v AS (
  SELECT recv_seq, record_time,
    coalesce(CASE WHEN obj THEN json_exists(value, '$.city_code') AND json_exists(value, '$.count') AND json_exists(value, '$.timestamp') ELSE false END, false) AS valid
  FROM j
), c AS (
  SELECT *, max(CASE WHEN valid THEN epoch_ms(record_time) END) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms,
    (epoch_ms(record_time) // 5000) * 5000 AS s0
  FROM v
), m AS (
  SELECT c.*, s0 - k * 5000 AS ws FROM c, (SELECT unnest([0, 1]) AS k) WHERE valid
)
SELECT recv_seq, to_timestamp(0) + to_milliseconds(ws) AS window_start, to_timestamp(0) + to_milliseconds(clock_ms) AS clock
FROM m WHERE ws + 10000 <= clock_ms - 3000
