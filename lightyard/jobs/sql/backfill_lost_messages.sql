WITH offered AS (
    SELECT target_table, device_id, polled_at, message_id, appended_at, count(*) AS n_rows
    FROM storable_elements SEMI JOIN message_snapshots USING (message_id)
    GROUP BY ALL
), stored AS (
    SELECT *, source_table AS target_table FROM history_rows
), written AS (
    SELECT target_table, max(created_at) AS last_write FROM stored GROUP BY ALL
)
SELECT target_table, device_id, polled_at, message_id, n_rows,
       CASE WHEN appended_at <= last_write THEN 'lost' ELSE 'pending' END AS reason
FROM offered
LEFT JOIN written USING (target_table)
ANTI JOIN stored USING (target_table, device_id, polled_at)
