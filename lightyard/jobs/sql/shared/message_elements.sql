WITH elements AS (
    SELECT message_id, topic, appended_at, device_id, polled_at, unnest(profile) AS element,
           CAST(generate_subscripts(profile, 1) - 1 AS INTEGER) AS pos
    FROM decoded_messages
), typed AS (
    SELECT *,
           [CASE WHEN json_type(element, f) IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(element ->> f AS INTEGER) END
            FOR f IN ['port_in', 'port_out', 'port_number']] AS ports,
           [CASE WHEN json_type(element, f) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN CAST(element ->> f AS DOUBLE) END
            FOR f IN ['frequency', 'attenuation', 'phase']] AS numbers
    FROM elements
)
SELECT message_id, topic, appended_at, device_id, polled_at, pos,
       ports[1] AS port_in, ports[2] AS port_out, ports[3] AS port_number,
       numbers[1] AS frequency, numbers[2] AS attenuation, numbers[3] AS phase
FROM typed
