WITH texts AS (
    SELECT *, try(decode(msg_value)) AS value_text FROM telemetry_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(value_text) AND regexp_matches(value_text, '^\s*\{')
                   THEN value_text END AS envelope
    FROM texts
)
SELECT message_id, topic, msg_key, msg_value, appended_at, envelope,
       coalesce(TRY_CAST(regexp_extract(try(decode(msg_key)), '^\d+$') AS BIGINT), 0) AS device_id,
       make_timestamp(CAST(TRY_CAST(envelope ->> 'timestamp' AS DECIMAL(18, 6))
                           * CAST(1000000 AS DECIMAL(19, 0)) AS BIGINT)) AS polled_at,
       CASE WHEN json_type(envelope, 'profile') = 'ARRAY'
            THEN json_extract(envelope, '$.profile[*]') END AS profile
FROM objects
