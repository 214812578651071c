-- Applies the commands that concern each ingress one after the other.
WITH RECURSIVE ingresses AS (
    SELECT device_id, port_in FROM connection_state
    UNION
    SELECT device_id, port_in FROM command_pairs
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, port_in
                                 ORDER BY issued_at, command_id, place) AS turn
    FROM (
        SELECT * FROM command_pairs
        UNION ALL BY NAME
        SELECT command_id, device_id, issued_at, http_method, port_in
        FROM accepted_commands JOIN ingresses USING (device_id)
        WHERE http_method = 'DELETE' AND coalesce(pair_id, port_in) = port_in
    )
), states AS (
    SELECT device_id, port_in, CAST(0 AS BIGINT) AS turn, port_out,
           CAST(NULL AS BIGINT) AS command_id, CAST(NULL AS TIMESTAMP) AS set_at
    FROM ingresses LEFT JOIN connection_state USING (device_id, port_in)
    UNION ALL
    SELECT s.device_id, s.port_in, t.turn,
           if(t.http_method = 'POST' AND s.port_out IS NOT NULL, s.port_out, t.port_out),
           if(t.http_method = 'POST' AND s.port_out IS NOT NULL, s.command_id, t.command_id),
           if(t.http_method = 'POST' AND s.port_out IS NOT NULL, s.set_at, t.issued_at)
    FROM states AS s
    JOIN turns AS t ON t.device_id = s.device_id AND t.port_in = s.port_in AND t.turn = s.turn + 1
)
SELECT device_id, port_in, port_out, command_id, set_at
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY device_id, port_in) AND port_out IS NOT NULL
