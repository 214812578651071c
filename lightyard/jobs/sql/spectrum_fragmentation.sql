WITH days AS (
    SELECT device_id, CAST(polled_at AS DATE) AS poll_date, max(polled_at) AS polled_at
    FROM clean_spectra
    GROUP BY 1, 2
), free AS (
    SELECT *, slot - row_number() OVER (PARTITION BY device_id, polled_at ORDER BY slot) AS block
    FROM (SELECT *, unnest(generate_series(15304, 15687)) AS slot FROM days)
    ANTI JOIN clean_spectra USING (device_id, polled_at, slot)
), blocks AS (
    SELECT device_id, polled_at, block, min(slot) AS first_slot, count(*) AS width
    FROM free
    GROUP BY ALL
)
SELECT device_id, poll_date, polled_at,
       CAST(384 - coalesce(sum(width), 0) AS INTEGER) AS n_used_slots,
       CAST(count(width) AS INTEGER) AS n_free_blocks,
       CAST(coalesce(max(width), 0) AS INTEGER) AS largest_free_block,
       coalesce(1 - max(width) / sum(width), 0) AS fragmentation,
       CAST(min(first_slot) FILTER (width >= 4) AS INTEGER) AS first_fit_slot
FROM days LEFT JOIN blocks USING (device_id, polled_at)
GROUP BY ALL
