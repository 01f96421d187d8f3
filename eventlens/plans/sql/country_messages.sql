-- Accepted country messages, one per distinct recv_seq.
WITH rec AS (
  SELECT * FROM country_feed QUALIFY row_number() OVER (PARTITION BY recv_seq) = 1
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS obj FROM rec
), f AS (
  SELECT json_type(value, '$.country_id') AS t, json_extract_string(value, '$.country_id') AS s,
    json_extract_string(value, '$.country_msg') AS country_msg
  FROM j WHERE obj
)
SELECT try_cast(s AS BIGINT) AS country_id, country_msg FROM f
WHERE t IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_full_match(s, '-?[0-9]+') AND try_cast(s AS BIGINT) IS NOT NULL
