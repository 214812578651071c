"""Connection plans and switch commands, modeled as changes to a table of desired connections.

That table, the *state*, has one ``port_out`` per ``device_id`` and ``port_in``. This package never
contacts hardware: requests are emitted as rows for a downstream sender.
"""
