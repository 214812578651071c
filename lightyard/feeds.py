"""Telemetry feed definitions: the schema, topic and history table for both device types."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """One field of a profile element, and the history column that stores it."""

    name: str
    type: str
    column: str
    required: bool = False


@dataclass(frozen=True)
class Feed:
    """The telemetry feed for one device type.

    If ``active_port`` names a field, an element is active only when that field is positive.
    """

    kind: str
    topic: str
    table: str
    fields: tuple[Field, ...]
    active_port: str | None = None

    @property
    def element_schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def element_type(self) -> str:
        return (
            f"struct<{','.join(f'{field.name}:{field.type}' for field in self.fields)}>"
        )

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


# Topic, field and column names match those used by the fleet's producers and history tables.
FIBER_SWITCH = Feed(
    kind="ofs",
    topic="OFS_telemetry",
    table="ofs_profile",
    fields=(
        Field("port_in", "int", "port1", required=True),
        Field("port_out", "int", "port2", required=True),
    ),
)

WAVE_SHAPER = Feed(
    kind="wss",
    topic="WSS_16000A_telemetry",
    table="wss_profile",
    fields=(
        Field("frequency", "double", "frequency", required=True),
        Field("attenuation", "double", "attenuation"),
        Field("phase", "double", "phase"),
        Field("port_number", "int", "port_number", required=True),
    ),
    active_port="port_number",
)

FEEDS = (FIBER_SWITCH, WAVE_SHAPER)
