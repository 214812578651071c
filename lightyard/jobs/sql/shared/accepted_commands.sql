-- Payloads are matched by their usual layout, as DuckDB has no XML parser.
SELECT DISTINCT *
FROM switch_commands
WHERE error_text IS NULL AND http_status NOT BETWEEN 400 AND 599
  AND (http_method = 'DELETE' OR http_method IN ('PATCH', 'POST') AND regexp_full_match(
      payload,
      '<cross-connects>(<pair><ingress>\s*[+-]?\d+\s*</ingress>'
      || '<egress>\s*[+-]?\d+\s*</egress></pair>)*</cross-connects>'))
