SELECT *, CASE WHEN observed_at IS NULL THEN 'unobserved'
               WHEN observed_port_out IS NULL THEN 'missing'
               WHEN desired_port_out IS NULL THEN 'unexpected'
               WHEN desired_port_out = observed_port_out THEN 'in_sync'
               ELSE 'misrouted' END AS verdict
FROM desired_and_observed
