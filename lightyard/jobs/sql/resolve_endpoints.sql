SELECT 'command' AS request_kind, command_id AS request_id, device_id, http_method,
       poll_url
       || if(http_method = 'DELETE' AND pair_id IS NOT NULL, '/pair=' || pair_id, '') AS url
FROM switch_commands LEFT JOIN device_configs USING (device_id)
UNION
SELECT 'poll', response_id, device_id, 'GET', poll_url
FROM poll_responses LEFT JOIN device_configs USING (device_id)
