WITH objects AS (
    SELECT device_id, kind,
           CASE WHEN json_valid(config) AND regexp_matches(config, '^\s*\{')
                THEN config END AS config
    FROM devices
)
SELECT device_id, kind, config,
       config ->> 'device' AS device_name,
       config ->> '$.namespace.ns' AS xml_namespace,
       config ->> '$.HEADERS."Content-Type"' AS content_type,
       CASE kind WHEN 'ofs' THEN config ->> 'API_URL'
                 WHEN 'wss' THEN replace(config ->> 'url', '{{ip}}', config ->> 'ip')
       END AS poll_url
FROM objects
