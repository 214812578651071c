"""Generate a small synthetic fleet dataset covering the edge cases the table schemas allow.

Timestamps cluster at, and one microsecond either side of, every time threshold used by the jobs.
The data includes conflicting duplicates, IDs out of timestamp order, clock skew, and data skewed
toward a single device.
"""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from lightyard.feeds import FIBER_SWITCH, WAVE_SHAPER
from lightyard.schemas import TABLES
from tests.support import at, to_epoch_seconds

NAN, INF = float("nan"), float("inf")
SWITCH_IDS = [1, 1, 1, 3, 5, 7, 9, 0]
SHAPER_IDS = [2, 2, 2, 4, 6, 8, 10, 0]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir, **tables):
    """Write every fleet table as Parquet. Tables that are not provided are written empty."""
    for name, ddl in TABLES.items():
        fields = (column.split() for column in ddl.split(","))
        schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return data_dir


def write_edge_case_fleet(data_dir, seed):
    generator = _EdgeCaseFleetGenerator(seed)
    return write_tables(
        data_dir, **{name: list(getattr(generator, name)()) for name in TABLES}
    )


def payload(pairs, attributes=""):
    pairs_xml = "".join(
        f"<pair><ingress>{a}</ingress><egress>{b}</egress></pair>" for a, b in pairs
    )
    return f"<cross-connects{attributes}>{pairs_xml}</cross-connects>"


class _EdgeCaseFleetGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def second(self):
        base = self.pick(
            0, 0, 0, 0, 300, 600, 1200, 3600, 21600, 43200, 86400, 259200, 3456000
        )
        offset = self.pick(0, 1, 4, 5, 15, 30, 56, 59, 60, 61, 64, 75, 120, 180, 240)
        return base + offset + self.pick(0, 0, 0, 0, 1e-6, -1e-6)

    def numbered(self, rows, gaps=1):
        ids = self.sample(range(1, int(len(rows) * gaps) + 1), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)

    def pairs(self):
        default_pairs = [(1, 5), (2, 6)]
        if self.random() < 0.5:
            return default_pairs
        return [
            (self.randint(0, 3), self.randint(5, 7)) for _ in range(self.randint(0, 4))
        ]

    def readings(self):
        default_readings = [
            (191.3, 1.0, 0.5, 1),
            (191.3125, NAN, None, 1),
            (191.325, 1.25, 4.0, 1),
        ]
        if self.random() < 0.5:
            return default_readings
        return [
            (
                self.pick(
                    15303, 15304, 15305, 15306, 15307, 15311, 15316, 15687, -1, 80001
                )
                / 80,
                self.pick(1.0, 1.5, 1.25, 3.0, 3.25, 9.0, None, NAN, INF),
                self.pick(0.0, 1.0, 6.0, -7.0, None, NAN),
                self.pick(1, 1, 1, 2),
            )
            for _ in range(self.randint(0, 7))
        ]

    def result(self):
        return self.pick(
            *[(200, None)] * 7, (204, None), (404, None), (None, None), (200, "lost")
        )

    def devices(self):
        for device_id in range(1, 9):
            config = {
                "device": f"unit {device_id}",
                "namespace": {
                    "ns": self.pick("urn:example:switch", "urn:example:other")
                },
                "API_URL": f"http://switch{device_id}.example.invalid/",
                "ip": "192.0.2.1",
                "url": "http://{{ip}}/{{ip}}",
            }
            config.pop(self.pick(*config, "", "", ""), None)
            config_json = self.pick(
                *[json.dumps(config)] * 6, json.dumps(config)[:-1], None, "[]"
            )
            device_type = (
                "amplifier" if device_id == 7 else ("wss", "ofs")[device_id % 2]
            )
            controller_id = None if device_id == 5 else (device_id + 1) // 4
            site = None if device_id == 8 else "north"
            yield device_id, device_type, controller_id, site, {
                1: 4,
                3: None,
                5: 0,
            }.get(device_id, 4), config_json

    def poll_responses(self):
        rows = []
        for _ in range(400):
            if self.random() < 0.5:
                device_id = self.choice(SWITCH_IDS)
                device_type = "ofs"
                body = payload(self.pairs(), ' xmlns="urn:example:switch"')
            else:
                device_id = self.choice(SHAPER_IDS)
                device_type = self.pick(*["wss"] * 9, "amplifier")
                body = "\n".join(
                    "\t".join(map(str, reading)) for reading in self.readings()
                )
            body = self.pick(*[body] * 8, body[:-9], "", " \n", None)
            status, error = self.pick(self.result(), self.result(), (None, "timeout"))
            rows.append(
                (device_id, device_type, at(self.second()), status, body, error)
            )
        return self.with_copies(self.numbered(rows))

    def telemetry_messages(self):
        rows = []
        for _ in range(700):
            if self.random() < 0.5:
                feed, device_id, elements = (
                    FIBER_SWITCH,
                    self.choice(SWITCH_IDS),
                    self.pairs(),
                )
            else:
                feed, device_id, elements = (
                    WAVE_SHAPER,
                    self.choice(SHAPER_IDS),
                    self.readings(),
                )
            field_names = [field.name for field in feed.fields]
            profile = [dict(zip(field_names, element)) for element in elements]
            if profile and self.random() < 0.2:
                corrupted = {
                    **profile[0],
                    self.choice(field_names): self.pick(None, "x", True, 0, 2.5),
                }
                profile[0] = self.pick(corrupted, corrupted, None, 7)
            poll_time = self.second()
            envelope = {
                "profile": self.pick(*[profile] * 15, None, "none"),
                "timestamp": self.pick(
                    *[to_epoch_seconds(poll_time)] * 15,
                    str(to_epoch_seconds(poll_time)),
                    None,
                    "soon",
                ),
            }
            value = json.dumps(envelope).encode()
            value = self.pick(
                *[value] * 25, value[: len(value) // 2], b"", b"\xff", None
            )
            key = self.pick(
                *[str(device_id).encode()] * 25, None, b"", b"-1", b"9" * 20
            )
            topic = self.pick(*[feed.topic] * 25, FIBER_SWITCH.topic, "stray")
            for _ in range(self.pick(1, 1, 1, 2, 3)):
                delay = self.pick(
                    0, 0, 0, 1, 60, 600, 600.000001, -600, -601, 21600, 43200
                )
                rows.append((topic, key, value, at(poll_time + delay)))
        return self.numbered(rows)

    def history(self, devices, generate_elements):
        rows = []
        for poll_index in range(400):
            device_id = self.choice(devices)
            poll_time = self.second()
            stored_at = at(poll_time + self.pick(1, 1, 60, 61, -1, 4000, 90000))
            polled_at = self.pick(*[at(poll_time)] * 20, None)
            for pos, element in enumerate(
                generate_elements(), self.pick(0, 0, 0, 0, 1)
            ):
                rows.append(
                    (device_id, polled_at, pos, *element, poll_index // 3, stored_at)
                )
        return self.numbered(rows, gaps=1.2)

    def ofs_profile(self):
        return self.history(SWITCH_IDS, self.pairs)

    def wss_profile(self):
        return self.history(SHAPER_IDS, self.readings)

    def spectrum_labels(self):
        polls = [
            (self.choice(SHAPER_IDS), at(self.second()), self.pick(0, 1))
            for _ in range(400)
        ]
        return self.numbered(polls)

    def controller_logs(self):
        for file_index in range(3):
            line_no = 0
            for _ in range(300):
                line_no += self.pick(*[1] * 6, 5000, 30000)
                timestamp = at(round(self.second()) + self.pick(0, 0, 0.001, 2))
                message = self.pick(
                    *[
                        f"{self.pick('Start', 'Finish')} Retrieving: {self.marker_tail()}"
                    ]
                    * 4,
                    f"Error retrieving cross-connects: try {line_no}",
                    f"Error retrieving wsp_data: try - {line_no}",
                    f"PATCH request sent. Status Code: {200 + line_no % 400}, Response: text",
                    " padded - text ",
                    "",
                )
                level = self.pick(
                    "INFO", "INFO", "DEBUG", "ERROR", "CRITICAL", "NOTICE", "info"
                )
                record = (
                    f"{timestamp:%Y-%m-%d %H:%M:%S,%f}"[:-3] + f" - {level} - {message}"
                )
                noise_lines = [
                    "",
                    f"  frame {line_no % 3}",
                    "Boom",
                    record[5:],
                    f"2024-02-30{record[10:]}",
                ]
                yield f"agent-{file_index}.log", line_no, file_index // 2, self.pick(
                    *[record] * 8, *noise_lines
                )

    def marker_tail(self):
        return self.pick(
            "poll", "poll", "poll from a", "poll from ä b", "scan from a", "poll now"
        )

    def switch_commands(self):
        rows = []
        for _ in range(300):
            method = self.pick(
                "PATCH", "POST", "POST", "POST", "DELETE", "DELETE", "GET"
            )
            pair_id = (
                self.pick(0, 1, 2, 3, 1, 2, None)
                if method in ("DELETE", "GET")
                else None
            )
            body = self.pick(
                *[payload(self.pairs())] * 8, payload([(1, 5), ("x", 6)]), None
            )
            status, error = self.result()
            body = None if method == "DELETE" else body
            issued_at = at(self.second())
            rows.append(
                (
                    self.choice(SWITCH_IDS),
                    issued_at,
                    method,
                    pair_id,
                    body,
                    status,
                    "",
                    error,
                )
            )
        return self.with_copies(self.numbered(rows))

    def connection_state(self):
        ingresses = [
            (device_id, port)
            for device_id in (1, 3, 5, 9, 70, -4)
            for port in range(1, 8)
        ]
        return [
            (*ingress, self.randint(5, 11)) for ingress in self.sample(ingresses, 36)
        ]

    def port_text(self, low, high):
        port = self.randint(low, high)
        return self.pick(
            *[str(port)] * 8, f" +0{port} ", f"{port}.0", "", "-1", "9" * 11
        )

    def plan_files(self):
        rows = []
        for _ in range(30):
            header = self.sample(
                ["source_port", "destination_port", "note", "source_port"], 3
            )
            records = [header] + [
                [
                    '"a,\nb"' if name == "note" else self.port_text(1, 4)
                    for name in header
                ]
                for _ in range(self.randint(0, 4))
            ]
            csv_text = self.pick("\n", "\r\n", "\n\n").join(
                ",".join(record) for record in records
            )
            rows.append(
                (
                    self.choice(SWITCH_IDS),
                    at(self.pick(0, 1)),
                    self.pick(*[csv_text] * 9, ""),
                )
            )
        return self.numbered(rows)

    def plan_rows(self):
        rows = [
            (self.pick(*SWITCH_IDS, None), self.port_text(0, 5), self.port_text(4, 9))
            for _ in range(120)
        ]
        return self.numbered(rows, gaps=300)

    def fiber_links(self):
        device_ids = (1, 3, 5, 9, 70, -4)
        links = [
            (
                *(self.choice(device_ids), self.randint(5, 11)),
                *(self.pick(*device_ids, *device_ids, 2), self.randint(1, 7)),
                self.pick(0.0, 0.25, 0.5, 0.75, 3.0, -1.0, None, NAN, INF),
            )
            for _ in range(120)
        ]
        return self.numbered([*links, (4, 1, 6, 1, 1.0), (8, 1, 8, 2, 1.0)])
