-- Log lines whose first content marker starts at position 2 or later, one per line id.
SELECT line_id, any_value(value) AS value FROM app_log
WHERE strpos(value, 'content:{') >= 2
GROUP BY line_id
