"""Test sliding-window blocking rates. Each call restarts the job from its persisted state."""

import random

import pytest

from fleetgauge.operators.rates import SlidingWindows, request_states, window_counts
from fleetgauge.streaming import rates
from fleetgauge.streaming.rates import sliding_blocking_rate
from fleetgauge.streaming.rates_sql import SLIDING_BLOCKING_RATE
from tests.rows import at, request
from tests.test_tables import stop

COLUMNS = (
    "window_start requests blocked_requests blocked_rate max_wait_time late_requests"
)


def generate_deliveries(num_deliveries):
    """Generate batches covering two hours of samples: most in order, some up to an hour late, some duplicated."""
    rng = random.Random(4)
    deliveries = [[] for _ in range(num_deliveries)]
    for event_time in range(0, 7_200, 30):
        for session_id in range(1, 5):
            row = request(
                session_id,
                rng.choice([0, 9]),
                event_time,
                wait_time=event_time,
                server_name=f"s{session_id % 2}",
            )
            for _ in range(rng.choice([1, 1, 1, 2])):
                arrival_time = event_time + rng.choice([0, 0, rng.randrange(3_600)])
                deliveries[
                    min(arrival_time * num_deliveries // 7_200, num_deliveries - 1)
                ].append(row)
    return deliveries


def test_empty_input_returns_no_rows(spark, landing):
    assert sliding_blocking_rate(spark, landing.folder).isEmpty()


@pytest.mark.parametrize("values", [{"slide": 0}, {"slide": 301}, {"lateness": -1}])
def test_invalid_window_settings_are_rejected(values):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(**values)
