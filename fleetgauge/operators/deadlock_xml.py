"""Parse deadlock graphs on the executors.

Spark's XML functions can neither return an element as XML nor group arbitrarily named children by their parent,
so deadlocks are the only event type parsed in Python.
"""

from collections.abc import Callable
from xml.etree import ElementTree

import pyarrow as pa


def _parse_deadlocks(event_data: str) -> list[ElementTree.Element]:
    try:
        return ElementTree.fromstring(event_data).findall("data/value/deadlock")
    except ElementTree.ParseError:
        return []


def graph(deadlock: ElementTree.Element) -> dict:
    deadlock.tail = None
    return {
        "process_count": len(deadlock.findall("process-list/process")),
        "victim_count": len(deadlock.findall("victim-list/victimProcess")),
        # Escape carriage returns, which XML parsers would otherwise normalize to line feeds.
        "graph": ElementTree.tostring(deadlock, encoding="unicode").replace(
            "\r", "&#13;"
        ),
    }


def objects(deadlock: ElementTree.Element) -> list[dict]:
    """Return the objects involved in a deadlock, flagging those that a victim was waiting on."""
    victim_ids = {
        victim.get("id") for victim in deadlock.iterfind("victim-list/victimProcess")
    } - {None}
    has_victim_by_object = {}
    for resource in deadlock.iterfind("resource-list/*"):
        if name := resource.get("objectname"):
            waiter_ids = {
                waiter.get("id") for waiter in resource.iterfind("waiter-list/waiter")
            }
            has_victim_by_object[name] = has_victim_by_object.get(
                name, False
            ) or not victim_ids.isdisjoint(waiter_ids)
    return [
        {"object_name": name, "has_victim": has_victim}
        for name, has_victim in has_victim_by_object.items()
    ]


def make_deadlock_parser(
    extractor: Callable, result_type: pa.DataType
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps an Arrow array of events to lists of ``extractor`` results, one per deadlock."""

    def describe_deadlocks(events: pa.Array) -> pa.Array:
        return pa.array(
            [
                [extractor(deadlock) for deadlock in _parse_deadlocks(event)]
                for event in events.to_pylist()
            ],
            result_type,
        )

    return describe_deadlocks
