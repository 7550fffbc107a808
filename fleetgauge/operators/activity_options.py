"""Options and output schema for the session activity report. This module does not read any data."""

import re
from dataclasses import dataclass

from fleetgauge.functions.sessions import SET_OPTIONS
from fleetgauge.operators.locks import LOCK_DOCUMENT_TYPE
from fleetgauge.operators.session_filter import SessionFilter, check_options
from fleetgauge.sources.store import table_identifier

KEY_TYPES = {
    "server_name": "string",
    "sampled_at": "timestamp_ntz",
    "session_id": "bigint",
    "request_id": "bigint",
}

COUNTERS = (
    "logical_reads",
    "physical_reads",
    "writes",
    "tempdb_allocations",
    "tempdb_current",
    "cpu_time",
    "used_memory",
)
TASK_COUNTERS = ("physical_io", "context_switches")
DELTAS = {
    name: "cpu_delta" if name == "cpu_time" else f"{name}_delta"
    for name in (*COUNTERS, *TASK_COUNTERS)
}

# Numeric columns rendered as strings in formatted output, mapped to their number of decimal places.
FORMATTED_NUMBERS = dict.fromkeys(
    (
        *COUNTERS,
        *TASK_COUNTERS,
        *DELTAS.values(),
        "tasks",
        "open_tran_count",
        "blocked_session_count",
    ),
    0,
) | {"percent_complete": 2}

SORTABLE_COLUMNS = (
    *FORMATTED_NUMBERS,
    "session_id",
    "elapsed_ms",
    "tran_start_time",
    "blocking_session_id",
    "host_name",
    "login_name",
    "database_name",
    "program_name",
    "start_time",
    "login_time",
)

ADDITIONAL_INFO_TYPE = f"""struct<
    language string, {", ".join(f"{option} string" for option in SET_OPTIONS)},
    isolation_level string, lock_timeout int, deadlock_priority int,
    text_size int, date_format string, date_first int, row_count bigint,
    command_type string, sql_handle string, plan_handle string,
    agent_job struct<job_id string, job_name string, step_id int, step_name string>,
    block_info struct<
        lock_type string, database_id bigint, object_id bigint, file_id bigint, hobt_id bigint,
        applock_hash string, metadata_resource string, schema_name string, object_name string>>"""

_LIST_ITEM_PATTERN = re.compile(r"\[([^\[\]]*)\]\s*(desc\b)?", re.IGNORECASE)


def _match_names(pattern: str, names: list[str]) -> list[str]:
    regex = re.escape(pattern).replace("%", ".*").replace("_", ".")
    return [name for name in names if re.fullmatch(regex, name, re.IGNORECASE)]


@dataclass(frozen=True)
class ActivityOptions:
    """Options for the activity report, validated on construction before any data is read.

    sessions: filter selecting the sessions to include.
    add_blockers: also include their blockers, regardless of the filter.
    requests_only: exclude sessions that have no request.
    text: ``sql_text`` is the request's 'statement', the statement 'guarded' against stale offsets and control
        characters, or the full 'batch'. A session without a request always shows its last batch.
    plans: omit ``query_plan`` ('none'), or include the plan for the 'statement' or the full 'batch'.
    tasks: 'none', the 'top_wait' of each request, or an aggregate of 'all' its tasks.
    outer_command: include the command sent by the client, if it belongs to this request.
    transactions: include the start time and log writes of the session's transactions.
    locks: include each request's locks, nested by database and object. Large lock documents are split, and the
        request's row is repeated for each ``locks_part``.
    average_time: include the statement's average duration.
    additional_info: include session settings, the agent job and, when ``tasks`` is 'all', lock wait details.
    block_leaders: include the number of sessions that each session blocks, directly or transitively.
    deltas: include counter deltas since the server's previous sample, for rows reported in both samples.
    delta_seconds: compute deltas against the latest sample that is at least this many seconds older.
    columns: bracketed names with ``%`` and ``_`` wildcards. Key columns always come first, and the rest are ordered
        by their first matching pattern. A feature is not computed unless one of its columns is selected or sorted by.
    sort: bracketed names, each optionally followed by ASC or DESC, that determine ``position`` within a sample.
    output: 'raw' numbers, or numbers and durations as strings, 'padded' to a common width per sample or 'unpadded'.
    nested: return ``locks`` and ``additional_info`` as a 'struct' for querying, or as 'xml' for display and export.
    """

    sessions: SessionFilter = SessionFilter()
    add_blockers: bool = True
    requests_only: bool = False
    text: str = "statement"
    plans: str = "none"
    tasks: str = "top_wait"
    outer_command: bool = False
    transactions: bool = False
    locks: bool = False
    average_time: bool = False
    additional_info: bool = False
    block_leaders: bool = False
    deltas: bool = False
    delta_seconds: int = 0
    columns: str = "[%duration][sql_text][sql_command][login_name][wait_info][%]"
    sort: str = "[start_time] ASC"
    output: str = "padded"
    nested: str = "struct"

    def __post_init__(self) -> None:
        check_options(
            self,
            text=("statement", "guarded", "batch"),
            plans=("none", "statement", "batch"),
            tasks=("none", "top_wait", "all"),
            output=("raw", "padded", "unpadded"),
            nested=("struct", "xml"),
        )
        if self.delta_seconds < 0:
            raise ValueError(
                f"delta_seconds must be 0 or more, not {self.delta_seconds}"
            )
        if not self._listed([*KEY_TYPES, *self.available_columns()]):
            raise ValueError(f"No available column fits {self.columns!r}")

    def available_columns(self) -> dict[str, str]:
        """Return the non-key columns of the enabled features, mapped to their raw types, in default order."""
        formatted = self.output != "raw"
        all_tasks = self.tasks == "all"
        column_specs = [
            (formatted, "string", ["duration"]),
            (formatted and self.average_time, "string", ["avg_duration"]),
            (not formatted, "bigint", ["elapsed_ms"]),
            (not formatted and self.average_time, "bigint", ["avg_elapsed_ms"]),
            (True, "bigint", COUNTERS),
            (all_tasks, "bigint", ["tasks", *TASK_COUNTERS]),
            (self.deltas, "bigint", [DELTAS[name] for name in COUNTERS]),
            (
                self.deltas and all_tasks,
                "bigint",
                [DELTAS[name] for name in TASK_COUNTERS],
            ),
            (True, "string", ["status", "wait_type"]),
            (self.tasks != "none" or self.block_leaders, "string", ["wait_info"]),
            (self.locks, LOCK_DOCUMENT_TYPE, ["locks"]),
            (self.locks, "int", ["locks_part"]),
            (self.transactions, "timestamp_ntz", ["tran_start_time"]),
            (self.transactions, "string", ["tran_log_writes"]),
            (True, "int", ["open_tran_count"]),
            (self.outer_command, "string", ["sql_command"]),
            (True, "string", ["sql_text"]),
            (self.plans != "none", "string", ["query_plan"]),
            (True, "bigint", ["blocking_session_id"]),
            (self.block_leaders, "bigint", ["blocked_session_count"]),
            (True, "double", ["percent_complete"]),
            (
                True,
                "string",
                ["host_name", "login_name", "database_name", "program_name"],
            ),
            (self.additional_info, ADDITIONAL_INFO_TYPE, ["additional_info"]),
            (True, "timestamp_ntz", ["start_time", "login_time"]),
            (True, "int", ["position", "session_number"]),
        ]
        return {
            name: data_type
            for enabled, data_type, names in column_specs
            if enabled
            for name in names
        }

    def _listed(self, names: list[str]) -> list[str]:
        patterns = [pattern for pattern, _ in _LIST_ITEM_PATTERN.findall(self.columns)]
        return list(
            dict.fromkeys(
                name for pattern in patterns for name in _match_names(pattern, names)
            )
        )

    def selected_columns(self) -> list[str]:
        """Return the selected non-key columns in output order."""
        return self._listed(list(self.available_columns()))

    def sort_columns(self) -> dict[str, bool]:
        """Map each sort column to whether it is sorted in descending order. Unsortable names are ignored."""
        sortable = [
            name
            for name in SORTABLE_COLUMNS
            if name in ("session_id", "elapsed_ms", *self.available_columns())
        ]
        order_by = {}
        for pattern, descending in _LIST_ITEM_PATTERN.findall(self.sort):
            for name in _match_names(pattern, sortable):
                order_by.setdefault(name, bool(descending))
        return order_by

    def schema(self) -> str:
        """Return the report's schema as a DDL string."""
        types = self.available_columns()
        if self.output != "raw":
            types |= dict.fromkeys(FORMATTED_NUMBERS, "string")
        if self.nested == "xml":
            types |= dict.fromkeys(("locks", "additional_info"), "string")
        columns = KEY_TYPES | {name: types[name] for name in self.selected_columns()}
        return ",\n".join(f"{name} {data_type}" for name, data_type in columns.items())

    def table_definition(self, table: str) -> str:
        """Return the CREATE TABLE statement for this report's destination table."""
        return f"CREATE TABLE IF NOT EXISTS {table_identifier(table)} (\n{self.schema()}\n) USING parquet"
