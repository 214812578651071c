"""Tests for graph jobs on topologies that need many iterations: chains and rings with tails."""

import random
from itertools import islice, pairwise

import pytest

from lightyard.jobs import fabric
from lightyard.jobs.sql import load_sql
from tests.odd_fleet import write_tables
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def long_haul(tmp_path_factory):
    device_ids = random.Random(0).sample(range(1, 10**12), 600)
    unused_ids = iter(device_ids)
    chain = list(islice(unused_ids, 270))
    edges = list(pairwise(chain))
    for size in (1, 2, 3, 4, 5, 6, 7, 9, 13, 16, 17, 65):
        tail = list(islice(unused_ids, size))
        ring = list(islice(unused_ids, size))
        edges += pairwise(tail + ring + ring[:1])
    return write_tables(
        str(tmp_path_factory.mktemp("long_haul")),
        devices=[(chain[0], "ofs", None, None, 8, None)],
        connection_state=[(device_id, 1, 9) for device_id in device_ids],
        fiber_links=[
            (n, src, 9, dst, 1, 0.25 * (n % 3)) for n, (src, dst) in enumerate(edges)
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        fabric.trace_light_paths,
        fabric.find_light_loops,
        fabric.switch_outage_impact,
        fabric.fabric_islands,
        fabric.least_loss_routes,
    ],
)
def test_graph_jobs_match_sql_on_long_chains_and_rings(spark, long_haul, job):
    assert_matches_sql(job(spark, long_haul), long_haul, load_sql(job.__name__))


def test_outage_impact_avoids_row_explosion_on_shared_trunk(spark, folder):
    # Exploding every path's device list at each hop would produce a billion rows.
    size = 1000
    device_ids = random.Random(0).sample(range(1, 10**12), 2 * size)
    feeders = device_ids[:size]
    trunk = device_ids[size:]
    edges = [*((feeder, trunk[0]) for feeder in feeders), *pairwise(trunk)]
    write_tables(
        folder,
        connection_state=[(device_id, 1, 9) for device_id in device_ids],
        fiber_links=[(n, src, 9, dst, 1, 0.5) for n, (src, dst) in enumerate(edges)],
    )
    assert_rows(
        fabric.switch_outage_impact(spark, folder),
        [(feeder, 1, 0, size, size + 1) for feeder in feeders]
        + [(device_id, size, size, 2 * size - 1, size + 1) for device_id in trunk],
    )


def test_routes_take_lower_loss_direction_on_bidirectional_ring(spark, folder):
    size = 600
    forward = [(n, n, 1, (n + 1) % size, 1, 0.01) for n in range(size)]
    reverse = [(size + n, (n + 1) % size, 2, n, 2, 0.02) for n in range(size)]
    write_tables(
        folder, devices=[(0, "ofs", None, None, 8, None)], fiber_links=forward + reverse
    )
    assert_rows(
        fabric.least_loss_routes(spark, folder),
        [(n, *min((n, n), (2 * (size - n), size - n))) for n in range(size)],
    )
