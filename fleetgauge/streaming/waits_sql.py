"""DuckDB SQL for the wait delta history after all samples have arrived. It is identical to the batch result."""

from fleetgauge.plans.waits_sql import WAIT_DELTAS

WAIT_DELTA_STREAM = WAIT_DELTAS
