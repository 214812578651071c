SELECT response_id, device_id, kind, polled_at, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN len(pairs)
                 WHEN outcome LIKE '%error' THEN 0 END AS INTEGER) AS n_elements
FROM switch_replies
UNION ALL
SELECT response_id, device_id, kind, polled_at, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN len(active)
                 WHEN outcome <> 'malformed' THEN 0 END AS INTEGER)
FROM shaper_replies
