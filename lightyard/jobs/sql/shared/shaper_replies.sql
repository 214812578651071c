WITH split AS (
    SELECT *, [[trim(regexp_replace(field, '^"(.*)"$', '\1'))
                FOR field IN string_split(line, chr(9))]
               FOR line IN regexp_split_to_array(regexp_replace(body, '^\s+|\s+$', '', 'g'),
                                                 '\r?\n')
               IF len(string_split(line, chr(9))) = 4] AS lines
    FROM distinct_polls
    WHERE kind = 'wss'
), parsed AS (
    SELECT *, [{'frequency': TRY_CAST(f[1] AS DOUBLE),
                'attenuation': TRY_CAST(f[2] AS DOUBLE),
                'phase': TRY_CAST(f[3] AS DOUBLE),
                'port_number': TRY_CAST(regexp_extract(f[4], '^[+-]?\d+$') AS INTEGER)}
               FOR f IN lines] AS readings
    FROM split
)
SELECT response_id, device_id, kind, polled_at,
       [r FOR r IN readings IF r.port_number > 0] AS active,
       CASE WHEN failure IS NOT NULL THEN failure
            WHEN NOT regexp_matches(coalesce(body, ''), '\S') THEN 'empty_body'
            WHEN len([r FOR r IN readings
                      IF r.frequency + r.attenuation + r.phase + r.port_number IS NULL]) > 0
            THEN 'malformed'
            ELSE 'ok' END AS outcome
FROM parsed
