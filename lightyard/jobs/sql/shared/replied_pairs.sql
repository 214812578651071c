SELECT response_id, CAST(generate_subscripts(pairs, 1) - 1 AS INTEGER) AS pos, device_id, polled_at,
       unnest(pairs, recursive := true)
FROM switch_replies
WHERE outcome = 'ok'
