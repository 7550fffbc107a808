"""Test the graph jobs on chain, ring, star and ladder graphs that are too large for a single task.

In the ladder graph, each session is blocked by two others.
By default the graphs and the task limit are scaled down. Set ``TEST_GRAPH_LINKS=100000`` to use the production limit.
"""

import os

import pytest

from fleetgauge.operators import graph
from fleetgauge.plans import activity, blocking, security
from tests.rows import batch, principal, request, session
from tests.support import Landing, assert_rows, run_cases_concurrently

NUM_EDGES = int(os.environ.get("TEST_GRAPH_LINKS", 60))
IDS = range(1, NUM_EDGES + 1)
EXPECTED_BLOCKED_COUNTS = [
    *[("chain", node, NUM_EDGES + 1 - node) for node in IDS],
    *[("ring", node, NUM_EDGES - 1) for node in IDS],
    ("star", 1, NUM_EDGES),
]
LADDER_LENGTH = NUM_EDGES // 2 + 2
EXPECTED_LADDER_BLOCKED_COUNTS = [
    ("ladder", node, LADDER_LENGTH - node) for node in range(LADDER_LENGTH - 1, 0, -1)
]


def expected_ladder_path_counts():
    """Yield path counts from the last blocker to the first: the sum of its two waiters' counts plus their two edges."""
    current_count, previous_count = 1, 0
    while True:
        yield current_count if current_count < 10**38 else None
        current_count, previous_count = (
            min(current_count + previous_count + 2, 10**38),
            current_count,
        )


CASES = {
    "counts": (
        blocking.blocked_session_counts,
        "server_name session_id session_count path_count",
        [
            *[(*row, row[-1]) for row in EXPECTED_BLOCKED_COUNTS],
            *[
                (*row, path_count)
                for row, path_count in zip(
                    EXPECTED_LADDER_BLOCKED_COUNTS, expected_ladder_path_counts()
                )
            ],
        ],
    ),
    "cycles": (
        blocking.blocking_cycles,
        "server_name session_id cycle_id cycle_size",
        [("ring", node, 1, NUM_EDGES) for node in IDS],
    ),
    "chains": (
        blocking.blocking_chains,
        "server_name session_id root_session_id depth",
        [
            row
            for node in IDS
            for row in (("chain", node + 1, 1, node), ("star", node + 1, 1, 1))
        ]
        + [("ladder", node + 1, 1, node) for node in range(1, LADDER_LENGTH)],
    ),
    "activity": (
        lambda spark, folder: activity.session_activity_preset(spark, folder).where(
            "blocked_session_count > 0"
        ),
        "server_name session_id blocked_session_count",
        EXPECTED_BLOCKED_COUNTS
        + EXPECTED_LADDER_BLOCKED_COUNTS
        + EXPECTED_LADDER_BLOCKED_COUNTS[:-2],
    ),
    "roles": (
        security.effective_role_members,
        "member_id role_id distance",
        [
            (NUM_EDGES + 1, 0, 2),
            *[
                row
                for role_id in IDS
                for row in ((role_id, 0, 1), (NUM_EDGES + 1, role_id, 1))
            ],
        ],
    ),
}


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    topologies = {
        "chain": [(1, 0), *[(node + 1, node) for node in IDS]],
        "ring": [(node, node % NUM_EDGES + 1) for node in IDS],
        "star": [(1, 0), *[(node + 1, 1) for node in IDS]],
        "ladder": [(node, node - 1) for node in range(1, LADDER_LENGTH + 1)],
    }
    second_blocker_requests = [
        request(node, node - 2, request_id=1, server_name="ladder")
        for node in range(3, LADDER_LENGTH + 1)
    ]
    roles = [
        principal(role_id, "r", "R", member_of=[0] * (role_id > 0))
        for role_id in range(NUM_EDGES + 1)
    ]
    return Landing.empty(tmp_path_factory.mktemp("graphs")).land(
        request_samples=[
            request(*edge, server_name=topology)
            for topology in topologies
            for edge in topologies[topology]
        ]
        + second_blocker_requests,
        session_samples=[
            session(waiter, server_name=topology)
            for topology in topologies
            for waiter, _ in topologies[topology]
        ],
        cached_batches=[batch(server_name=topology) for topology in topologies],
        security_principals=[
            *roles,
            principal(NUM_EDGES + 1, "ann", member_of=list(IDS)),
        ],
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, landed):
    def check_case(name):
        job, columns, expected = CASES[name]
        assert_rows(job(spark, landed), columns, expected)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(graph, "TASK_LIMIT", min(graph.TASK_LIMIT, NUM_EDGES // 2))
        return run_cases_concurrently(request, check_case)


@pytest.mark.parametrize("name", CASES)
def test_job_on_large_graphs(outcomes, name):
    outcomes[name].result()
