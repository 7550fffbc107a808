"""Predicates and decoders for session and request rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import decode

SYSTEM_DATABASES = ("master", "tempdb", "model", "msdb")

# A session's ON/OFF SET options, and the report labels for option codes.
SET_OPTIONS = (
    "quoted_identifier",
    "arithabort",
    "ansi_null_dflt_on",
    "ansi_defaults",
    "ansi_warnings",
    "ansi_padding",
    "ansi_nulls",
    "concat_null_yields_null",
)
SET_OPTION_LABELS = {0: "OFF", 1: "ON"}
ISOLATION_LEVELS = {
    0: "Unspecified",
    1: "ReadUncomitted",
    2: "ReadCommitted",
    3: "Repeatable",
    4: "Serializable",
    5: "Snapshot",
}


def is_blocked() -> Column:
    """Return whether a request is blocked by another session.

    Negative blocker ids are internal to the engine, and parallel queries report their own session as the blocker.
    """
    return F.expr("blocking_session_id > 0 AND blocking_session_id != session_id")


def is_user_connection() -> Column:
    """Return whether a session is a user process in a non-system database."""
    return F.col("is_user_process") & ~F.lower("database_name").isin(*SYSTEM_DATABASES)


def decode_session_settings() -> list[Column]:
    """Return the fields of a session's ``settings``, with codes mapped to labels."""
    return [
        F.col("settings.language"),
        *[
            decode(f"settings.{option}", SET_OPTION_LABELS).alias(option)
            for option in SET_OPTIONS
        ],
        decode("settings.isolation_level", ISOLATION_LEVELS).alias("isolation_level"),
        F.col("settings.lock_timeout"),
        F.col("settings.deadlock_priority"),
    ]
