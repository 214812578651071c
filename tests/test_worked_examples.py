"""Tests that compare reports with hand-computed rows on both sides of each threshold."""

import math

import pytest
from pyspark.errors import PySparkException

from lightyard.jobs import (
    connections,
    controllers,
    fabric,
    monitors,
    predictions,
    shapers,
    switches,
)
from tests.odd_fleet import payload, write_tables
from tests.support import assert_rows, at, make_shaper_message, make_switch_message

TICK, DAY = 1e-6, 86_400


def make_switch_history(polls):
    """Build history rows for switch 1 from a mapping of poll time in seconds to port pairs."""
    rows = [
        (t, pos, pair) for t, pairs in polls.items() for pos, pair in enumerate(pairs)
    ]
    return [
        (n, 1, at(t), pos, *pair, 0, at(t)) for n, (t, pos, pair) in enumerate(rows)
    ]


def make_shaper_history(attenuations_by_device, interval_seconds=5):
    """Build history rows with the given attenuations in a single slot (15448) per wave shaper."""
    rows = [
        (d, i * interval_seconds, db)
        for d, dbs in attenuations_by_device.items()
        for i, db in enumerate(dbs)
    ]
    return [
        (n, d, at(t), 0, 193.1, db, 0.0, 1, 0, at(t))
        for n, (d, t, db) in enumerate(rows)
    ]


def command(command_id, offset_seconds, method, pair_id=None, pairs=None, status=204):
    return (
        command_id,
        1,
        at(offset_seconds),
        method,
        pair_id,
        pairs and payload(pairs),
        status,
        "",
        None,
    )


def log(*entries):
    """Build one log file's rows from ``(seconds, message)``; a None time omits the record prefix."""
    prefixes = [
        f"{at(t):%F %T,%f}"[:-3] + " - INFO - " if t is not None else ""
        for t, _ in entries
    ]
    return [
        ("a.log", n, 7, prefix + e[1])
        for n, (prefix, e) in enumerate(zip(prefixes, entries), 1)
    ]


def test_connection_interval_ends_on_pair_removal_not_polling_gap(spark, folder):
    polls = {
        0: [(1, 17)],
        DAY: [(1, 18), (1, 17)],
        DAY + 5: [(2, 18)],
        DAY + 10: [(1, 17)],
    }
    assert_rows(
        switches.connection_intervals(
            spark, write_tables(folder, ofs_profile=make_switch_history(polls))
        ),
        [
            (1, 1, at(0), 17, at(DAY), at(DAY + 5), 2),
            (1, 2, at(DAY + 5), 18, at(DAY + 5), at(DAY + 10), 1),
            (1, 1, at(DAY + 10), 17, at(DAY + 10), None, 1),
        ],
    )


def test_command_confirmation_window_is_five_minutes_inclusive(spark, folder):
    polls = {-TICK: [(3, 19)], 0: [(1, 17)], 300: [(2, 18)], 300 + TICK: [(3, 19)]}
    commands = [
        command(1, 0, "PATCH", pairs=[(1, 17), (2, 20), (2, 18), (3, 19)]),
        command(2, 301, "POST", pairs=[(1, 17)]),
        command(3, 0, "POST", pairs=[(1, 17)], status=409),
    ]
    write_tables(
        folder, ofs_profile=make_switch_history(polls), switch_commands=commands * 2
    )
    assert_rows(
        connections.command_confirmation(spark, folder),
        [
            (1, 1, 1, 17, 2, at(0), 0.0, "confirmed"),
            (1, 2, 1, 18, 2, at(300), 300.0, "confirmed"),
            (1, 3, 1, 19, 2, None, None, "not_seen"),
            (2, 1, 1, 17, 0, None, None, "unobserved"),
        ],
    )


def test_changes_match_commands_from_five_seconds_before_previous_poll(spark, folder):
    polls = {10: [(1, 17), (2, 18), (3, 19)], 20: [(3, 23), (4, 24), (5, 25)]}
    commands = [
        command(1, 5, "DELETE", 1),
        command(2, 5 - TICK, "DELETE", 2),
        command(3, 20, "PATCH", pairs=[(3, 22), (4, 24)]),
        command(4, 20 + TICK, "POST", pairs=[(5, 25)]),
    ]
    write_tables(
        folder, ofs_profile=make_switch_history(polls), switch_commands=commands
    )
    unexplained = [(2, 18, None), (3, 19, 23), (5, None, 25)]
    assert_rows(
        connections.unexplained_changes(spark, folder),
        [(1, at(20), port, at(10), old, new) for port, old, new in unexplained],
    )


def test_dry_run_assigns_first_matching_verdict_to_each_row(spark, folder):
    expected_verdicts = {
        (1, "1.0", "7"): "invalid",
        (2, "1", "7"): "unknown_device",
        (1, "1", "12"): "superseded",
        (1, "1", "7"): "no_change",
        (1, "1", "13"): "out_of_range",
        (1, "7", "12"): "out_of_range",
        (1, "2", "12"): "reroute",
        (1, "6", "8"): "new",
        (1, "4", "9"): "egress_clash",
    }
    write_tables(
        folder,
        devices=[(1, "ofs", 1, "north", 6, None), (2, "wss", 1, "north", 6, None)],
        connection_state=[(1, 1, 7), (1, 2, 8), (1, 3, 9)],
        plan_rows=[(seq, *row) for seq, row in enumerate(expected_verdicts)],
    )
    verdicts_df = connections.plan_dry_run(spark, folder).select("seq", "verdict")
    assert_rows(verdicts_df, enumerate(expected_verdicts.values()))


def test_site_outage_requires_three_devices_with_errors_at_most_fifteen_seconds_apart(
    spark, folder
):
    errors = [
        (1, 0),
        (2, 15),
        (1, 15),
        (3, 30),
        (1, 45 + TICK),
        (2, 50),
        (2, 51),
        (9, 52),
    ]
    responses = [
        (n, d, "ofs", at(t), None, None, "timeout") for n, (d, t) in enumerate(errors)
    ]
    write_tables(
        folder,
        devices=[(device, "ofs", 1, "north", 4, None) for device in (1, 2, 3, 4)],
        poll_responses=[
            *responses,
            responses[0],
            (99, 3, "ofs", at(53), 500, "", None),
        ],
    )
    assert_rows(
        controllers.site_outages(spark, folder), [("north", at(0), at(30), 4, 3, 4)]
    )


def test_outlier_requires_five_prior_readings_and_deviation_above_two_db(spark, folder):
    attenuations = {
        1: [5.0, 5.0, 5.0, math.nan, 5.0, 9.0],
        2: [5.0, 5.0, 5.0, 7.0, 7.0, 7.0, 7.5],
        3: [5.0, 5.0, 5.0, 5.0, 5.0, 2.5],
    }
    assert_rows(
        shapers.attenuation_outliers(
            spark, write_tables(folder, wss_profile=make_shaper_history(attenuations))
        ),
        [(2, 15448, at(30), 1, 7.5, 5.0, 2.5), (3, 15448, at(25), 1, 2.5, 5.0, -2.5)],
    )


def test_detects_rejected_plans_and_backward_clock_steps_in_logs(spark, folder):
    def make_patch_message(status):
        return f"PATCH request sent. Status Code: {status}, Response: "

    lines = log(
        (5, make_patch_message(400)),
        (5, make_patch_message(204)),
        (None, make_patch_message(500)),
        (4.75, make_patch_message(599)),
        (6, "polling"),
    )
    write_tables(folder, controller_logs=lines)
    assert_rows(
        controllers.logged_plan_results(spark, folder), [(7, at(0).date(), 3, 2, at(5))]
    )
    clock_steps_df = controllers.controller_clock_steps(spark, folder)
    assert_rows(clock_steps_df, [("a.log", 4, 7, at(4.75), at(5), -0.25)])


def test_topic_health_window_start_is_inclusive(spark, folder):
    valid_messages = [
        make_switch_message(n, 1, 50, [(1, 17)], t) for n, t in enumerate([59, 60, 659])
    ]
    write_tables(
        folder,
        telemetry_messages=[
            *valid_messages,
            (3, valid_messages[0][1], b"1", b"{", at(660)),
        ],
    )
    payload_size = len(valid_messages[0][3])
    assert_rows(
        monitors.stream_topic_health(spark, folder).drop("topic"),
        [
            (at(-540), "ok", 1, payload_size, 9.0),
            (at(60), "ok", 2, 2 * payload_size, 609.0),
            (at(660), "corrupt", 1, 1, None),
        ],
    )


def test_defects_are_reported_only_for_current_links(spark, folder):
    links = [
        (1, 3, 9, 1, None),
        (1, 3, 2, 1, 0.0),
        (1, 4, 2, 1, -1.0),
        (1, 2, 1, 3, 0.5),
    ]
    write_tables(
        folder,
        devices=[(device, "ofs", 1, "north", 2, None) for device in (1, 2)],
        fiber_links=[(n, *link) for n, link in enumerate([*links, (2, 4, 9, 1, 0.5)])],
    )
    assert_rows(
        fabric.cabling_defects(spark, folder).select(
            "from_device", "from_port", "defect"
        ),
        [(1, 3, "shared_inlet"), (1, 4, "shared_inlet"), (1, 4, "unmeasured")]
        + [
            (1, 2, defect)
            for defect in ("no_such_egress", "no_such_inlet", "same_device")
        ]
        + [(2, 4, "unknown_device")],
    )


def test_models_handle_extreme_attenuation_values(spark, folder):
    attenuations = {
        1: [120.0] * 6,
        2: [110.0] * 5 + [400.0],
        3: [1.7e308] * 5 + [-1.7e308],
    }
    messages = [
        make_shaper_message(d, d, 9 * DAY, [(193.1, -dbs[0], 0.0, 1)])
        for d, dbs in attenuations.items()
    ]
    write_tables(
        folder,
        wss_profile=make_shaper_history(attenuations, DAY),
        telemetry_messages=messages,
    )
    forecasts_df = predictions.attenuation_forecast(spark, folder).select(
        "device_id", "forecast"
    )
    assert_rows(forecasts_df, [(1, 120.0), (2, 110.0), (3, 1.7e308)])
    for job, anomalous_ids in [
        (predictions.spectrum_anomaly_scores, [2, 3]),
        (monitors.stream_spectrum_anomalies, [1, 2, 3]),
    ]:
        scores = job(spark, folder).filter("score > 100").sort("device_id").collect()
        assert [
            row.device_id for row in scores if math.isfinite(row.score)
        ] == anomalous_ids


def test_extreme_link_loss_is_summed_or_raises_but_is_never_dropped(spark, folder):
    def compute_routes(loss):
        core_switch = (1, "ofs", None, None, 8, None)
        link = (1, 1, 9, 2, 1, loss)
        return fabric.least_loss_routes(
            spark, write_tables(folder, devices=[core_switch], fiber_links=[link])
        )

    assert_rows(compute_routes(1e13), [(1, 0, 0), (2, 10**15, 1)])
    with pytest.raises(PySparkException, match="too large"):
        compute_routes(1e17)


def test_light_path_breaks_at_first_mismatched_hop_even_in_cycle(spark, folder):
    # Device 1 feeds the cycle 2 -> 3 -> 4 -> 2, 5 links to 6, and 7 is isolated.
    edges = [(1, 2), (2, 3), (3, 4), (4, 2), (5, 6)]
    reported_pairs = {1: [(1, 9)], 3: [(1, 8)], 4: [], 5: [(1, 9)], 7: [(1, 9)]}
    write_tables(
        folder,
        connection_state=[(device, 1, 9) for device in range(1, 8)],
        fiber_links=[(n, src, 9, dst, 1, 0.5) for n, (src, dst) in enumerate(edges)],
        telemetry_messages=[
            make_switch_message(d, d, 0, pairs) for d, pairs in reported_pairs.items()
        ],
    )
    assert_rows(
        fabric.broken_light_paths(spark, folder),
        [
            (1, 1, 4, 2, 1, 3, 3, 1, "misrouted", "broken"),
            (5, 1, 2, 0, 1, None, None, None, None, "unverified"),
            (7, 1, 1, 0, 0, None, None, None, None, "intact"),
        ],
    )


def test_loss_budget_uses_only_latest_spectrum(spark, folder):
    polls = [(5, 0, 193.1, 2.0, 1), (5, 1, 193.1125, 4.0, 1), (0, 0, 193.1, 9.0, 2)]
    write_tables(
        folder,
        devices=[(2, "wss", 1, "north", 4, None)],
        connection_state=[(1, 1, 9), (1, 2, 10)],
        fiber_links=[(1, 1, 9, 2, 1, 0.5), (2, 1, 10, 2, 2, None)],
        wss_profile=[
            (n, 2, at(t), *r, 0.0, port, 0, at(9))
            for n, (t, *r, port) in enumerate(polls)
        ],
    )
    assert_rows(
        fabric.light_path_loss_budget(spark, folder),
        [
            (1, 1, 15448, 15449, 2, 1, at(5), 0, 0.5, 3.0, 3.5, 4.5),
            (1, 2, -1, None, 2, 2, at(5), 1, 0.0, None, None, None),
        ],
    )
