WITH sheets AS (
    SELECT *, [[regexp_replace(field, '(?s)^"(.*)"$', '\1')
                FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)]
               FOR line IN regexp_extract_all(csv_text, '(?:"[^"]*"|[^\r\n"])+')] AS lines
    FROM plan_files
)
SELECT plan_id, device_id, submitted_at, lines,
       len(lines[1]) + 1 - list_position(list_reverse(lines[1]), 'source_port') AS ingress_at,
       len(lines[1]) + 1 - list_position(list_reverse(lines[1]), 'destination_port') AS egress_at
FROM sheets
