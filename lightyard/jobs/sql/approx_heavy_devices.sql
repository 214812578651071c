SELECT source_table, device_id,
       CAST(sum(count(*)) OVER (PARTITION BY source_table) AS BIGINT) AS total_rows,
       count(*) AS estimated_rows
FROM history_rows
GROUP BY source_table, device_id
QUALIFY estimated_rows * 100 >= total_rows
