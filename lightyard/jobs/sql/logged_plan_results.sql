WITH sent AS (
    SELECT *, regexp_matches(message, '^PATCH request sent\. Status Code: [45]') AS refused
    FROM log_records
    WHERE regexp_matches(message, '^PATCH request sent\. Status Code: \d{3}, Response:')
)
SELECT controller_id, CAST(logged_at AS DATE) AS log_date, count(*) AS n_sent,
       count(*) FILTER (refused) AS n_refused, max(logged_at) FILTER (refused) AS last_refused_at
FROM sent
GROUP BY ALL
