SELECT * FROM fiber_links
QUALIFY link_id = max(link_id) OVER (PARTITION BY from_device, from_port)
