WITH lines AS (
  SELECT line_id, any_value(host) AS host, any_value(received_at) AS seen, any_value(value) AS value
  FROM app_log WHERE value IS NOT NULL GROUP BY line_id),
parts AS (SELECT line_id, host, seen, unnest(string_split(value, chr(10))) AS part FROM lines),
frames AS (
  SELECT *, regexp_extract(part, 'at ([^(]+)\(', 1) AS method, regexp_extract(part, '\(([^:]+):', 1) AS file,
         CAST(regexp_extract(part, ':([0-9]+)\)', 1) AS INTEGER) AS line
  FROM parts WHERE regexp_full_match(part, '[ \t]*at [^ \t\r():]+\([^ \t\r():]+:[0-9]{1,9}\)\r?'))
SELECT method, file, line, count(*) AS frames, count(DISTINCT line_id) AS failures, count(DISTINCT host) AS hosts,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM frames GROUP BY method, file, line
