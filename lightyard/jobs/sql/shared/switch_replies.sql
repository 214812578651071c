-- DuckDB has no XML parser, so this only covers the layouts that switches are known to send.
WITH bodies AS (
    SELECT distinct_polls.*, coalesce(xml_namespace, 'urn:example:switch') AS expected,
           regexp_replace(regexp_replace(body, '<(/?)\w+:', '<\1', 'g'),
                          '(?s)<standby>.*</standby>', '') AS bare
    FROM distinct_polls LEFT JOIN device_configs USING (device_id)
    WHERE distinct_polls.kind = 'ofs'
), parsed AS (
    SELECT *, CASE WHEN regexp_extract(body, 'xmlns[:\w]*="([^"]*)"', 1) <> expected THEN [] ELSE [
        {'port_in': TRY_CAST(regexp_extract(p, '^<pair><ingress>\s*([+-]?\d+)\s*<', 1) AS INTEGER),
         'port_out': TRY_CAST(regexp_extract(regexp_extract(p, '<egress>([^<]*)', 1),
                                             '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)}
        FOR p IN regexp_extract_all(bare, '(?s)<pair>.*?</pair>')] END AS pairs
    FROM bodies
)
SELECT response_id, device_id, kind, polled_at, pairs,
       CASE WHEN failure IS NOT NULL THEN failure
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN NOT regexp_matches(bare, '</cross-connects>\s*$') THEN 'malformed'
            WHEN len([p FOR p IN pairs IF p.port_in IS NULL OR p.port_out IS NULL]) > 0
            THEN 'malformed'
            ELSE 'ok' END AS outcome
FROM parsed
