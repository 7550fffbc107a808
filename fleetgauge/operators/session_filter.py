"""Filters that select the sessions to include in a report."""

import re
from collections.abc import Collection
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.text import (
    equals_ignore_case,
    matches_like_pattern,
    like_to_regex,
)
from fleetgauge.keys import SAMPLE, SESSION
from fleetgauge.operators.blockers import wait_for_graph
from fleetgauge.operators.graph import Graphs
from fleetgauge.operators.skew import BROADCAST_ROWS, bloom_prefilter
from fleetgauge.sources.workspace import checkpoint_frame

FILTER_COLUMNS = {
    "session": "session_id",
    "program": "program_name",
    "login": "login_name",
    "host": "host_name",
    "database": "database_name",
}
SLEEPING_LEVELS = ("none", "in_transaction", "all")


def check_options(options: object, **choices: Collection[str]) -> None:
    """Raise ``ValueError`` if a field of the options dataclass is None, has the wrong type or is not in its choices."""
    for field in fields(options):
        value = getattr(options, field.name)
        if not isinstance(value, field.type):
            raise ValueError(
                f"{field.name} must be a {field.type.__name__}, not {value!r}"
            )
        if field.name in choices and value not in choices[field.name]:
            raise ValueError(
                f"{field.name} must be one of {', '.join(choices[field.name])}, not {value!r}"
            )


@dataclass(frozen=True)
class SessionFilter:
    """Criteria for including and excluding sessions.

    ``include`` and ``exclude`` match the fields named by ``include_by`` and ``exclude_by``. For 'session' the value is
    an id. Otherwise it is a LIKE pattern (``%``, ``_``, ``[a-z]``, ``[^a-z]``) that ignores case and trailing spaces,
    with ``escape`` as its escape character. An empty string (or session 0) disables that filter.
    ``sleeping`` selects which sleeping sessions to include: none, those with an open transaction, or all.
    """

    include: str = ""
    include_by: str = "session"
    exclude: str = ""
    exclude_by: str = "session"
    collector: bool = False
    system: bool = False
    sleeping: str = "in_transaction"
    escape: str = ""

    def __post_init__(self) -> None:
        check_options(
            self,
            include_by=FILTER_COLUMNS,
            exclude_by=FILTER_COLUMNS,
            sleeping=SLEEPING_LEVELS,
        )
        for value, filter_by in (
            (self.include, self.include_by),
            (self.exclude, self.exclude_by),
        ):
            if filter_by == "session" and not re.fullmatch("[0-9]{0,18}", value):
                raise ValueError(
                    f"A session filter must be a session id, not {value!r}"
                )
            like_to_regex(value, self.escape)

    def condition(self) -> Column:
        """Build the filter predicate. A null in the filtered column fails both the include and exclude filters."""
        predicate = (
            F.lit(True)
            if self.sleeping == "all"
            else ~equals_ignore_case("status", "sleeping")
        )
        if self.sleeping == "in_transaction":
            predicate |= F.col("open_tran_count") > 0
        if not self.collector:
            predicate &= ~F.col("is_collector")
        if not self.system:
            predicate &= F.col("is_user_process")
        if (
            included := _matches(self.include, self.include_by, self.escape)
        ) is not None:
            predicate &= included
        if (
            excluded := _matches(self.exclude, self.exclude_by, self.escape)
        ) is not None:
            predicate &= ~excluded
        return predicate


def _matches(value: str, filter_by: str, escape: str) -> Column | None:
    if filter_by == "session":
        return F.col("session_id") == int(value) if value.strip("0") else None
    return (
        matches_like_pattern(FILTER_COLUMNS[filter_by], value, escape)
        if value
        else None
    )


def blocking_graphs(
    sessions: DataFrame, requests: DataFrame, chosen: SessionFilter
) -> Graphs:
    """Build each sample's wait-for graph. Traversals start from the sessions that match the filter."""
    origin = F.when(chosen.condition(), 0).alias("origin")
    waiters = sessions.select(
        *SAMPLE,
        F.col("session_id").alias("source"),
        origin,
        F.lit(True).alias("has_row"),
    )
    return Graphs.of(
        wait_for_graph(requests).join(waiters, [*SAMPLE, "source"], "left").distinct(),
        SAMPLE,
    )


def with_blockers(
    sessions: DataFrame, graphs: Graphs, chosen: SessionFilter
) -> DataFrame:
    """Return the sessions that match the filter and their direct and transitive blockers, keeping duplicates.

    ``distance`` is 0 for matching sessions; for blockers it is the shortest path length from a matching session.
    Traversal does not continue through a session that has no session row.
    """
    reachable = graphs.where("has_row").reach()
    blockers = checkpoint_frame(
        reachable.selectExpr(*SAMPLE, "node AS session_id", "distance")
    )
    if blockers.count() <= BROADCAST_ROWS:
        blockers = F.broadcast(blockers)
    else:
        sessions = bloom_prefilter(
            sessions, blockers.select(SESSION), also=chosen.condition()
        )
    distance = F.when(chosen.condition(), 0).otherwise(F.col("distance"))
    return (
        sessions.join(blockers, SESSION, "left")
        .withColumn("distance", distance)
        .where("distance IS NOT NULL")
    )


def filtered_sessions_with_blockers(
    sessions: DataFrame, requests: DataFrame, chosen: SessionFilter
) -> DataFrame:
    """Return the distinct sessions from ``with_blockers`` with their distance and login name."""
    selected_sessions = with_blockers(
        sessions, blocking_graphs(sessions, requests, chosen), chosen
    )
    return selected_sessions.select(
        *SESSION, "distance", F.rtrim("login_name").alias("login_name")
    ).distinct()
