WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN error_text IS NOT NULL OR http_status IS NULL THEN 'transport_error'
                WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                ELSE 'ok' END AS outcome
    FROM switch_commands
)
SELECT c.command_id, c.device_id, c.http_method, c.outcome,
       CASE WHEN c.outcome = 'ok' OR c.outcome = 'http_error' AND c.http_method <> 'DELETE'
            THEN c.http_status END AS returned_status,
       min(retry.issued_at) AS recovered_at
FROM judged AS c
LEFT JOIN judged AS retry
    ON c.outcome <> 'ok' AND retry.outcome = 'ok'
    AND retry.device_id = c.device_id AND retry.http_method = c.http_method
    AND retry.pair_id IS NOT DISTINCT FROM c.pair_id
    AND retry.payload IS NOT DISTINCT FROM c.payload
    AND retry.issued_at > c.issued_at AND retry.issued_at <= c.issued_at + INTERVAL 60 SECOND
GROUP BY ALL
