"""Schemas of the fleet tables. All timestamps are UTC, stored without a time zone."""

TABLES = {
    "devices": """device_id bigint, kind string, controller_id bigint, site string,
        port_count int, config string""",
    "poll_responses": """response_id bigint, device_id bigint, kind string,
        polled_at timestamp_ntz, http_status int, body string, error_text string""",
    "telemetry_messages": """message_id bigint, topic string, msg_key binary, msg_value binary,
        appended_at timestamp_ntz""",
    "ofs_profile": """id bigint, device_id bigint, polled_at timestamp_ntz, pos int,
        port1 int, port2 int, batch_id bigint, created_at timestamp_ntz""",
    "wss_profile": """id bigint, device_id bigint, polled_at timestamp_ntz, pos int,
        frequency double, attenuation double, phase double, port_number int,
        batch_id bigint, created_at timestamp_ntz""",
    "spectrum_labels": "label_id bigint, device_id bigint, polled_at timestamp_ntz, faulty int",
    "controller_logs": "log_file string, line_no bigint, controller_id bigint, line_text string",
    "switch_commands": """command_id bigint, device_id bigint, issued_at timestamp_ntz,
        http_method string, pair_id int, payload string, http_status int, reply_text string,
        error_text string""",
    "connection_state": "device_id bigint, port_in int, port_out int",
    "plan_files": "plan_id bigint, device_id bigint, submitted_at timestamp_ntz, csv_text string",
    "plan_rows": "seq bigint, device_id bigint, source_port string, destination_port string",
    "fiber_links": """link_id bigint, from_device bigint, from_port int, to_device bigint,
        to_port int, loss_db double""",
}

# Sentinel device id for rows whose source device is unknown.
UNKNOWN_DEVICE = 0
