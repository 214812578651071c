SELECT DISTINCT *,
       CASE WHEN error_text IS NOT NULL OR http_status IS NULL THEN 'transport_error'
            WHEN http_status BETWEEN 400 AND 599 OR kind = 'wss' AND http_status <> 200
            THEN 'http_error' END AS failure
FROM poll_responses
