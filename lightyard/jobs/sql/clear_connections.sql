SELECT * FROM connection_state
WHERE device_id NOT IN (
    SELECT device_id FROM accepted_commands WHERE http_method = 'DELETE' AND pair_id IS NULL
)
