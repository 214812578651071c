SELECT response_id, CAST(generate_subscripts(active, 1) - 1 AS INTEGER) AS pos,
       device_id, polled_at, unnest(active, recursive := true)
FROM shaper_replies
WHERE outcome = 'ok'
