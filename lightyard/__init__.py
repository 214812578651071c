"""Spark jobs for the telemetry, connection plans and logs of a fleet of optical switches."""

__version__ = "0.1.0"
