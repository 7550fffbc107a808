import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm.parcels import Post, unpack_messages
from fleetgauge.llm.repeated_strings import remove_repeated_strings
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import by_id, make_documents_df, generate_prose


def split_by_destination(tables):
    messages = pa.concat_tables(tables).sort_by("stop")
    destinations, starts, counts = np.unique(
        messages["stop"], return_index=True, return_counts=True
    )
    return {
        dest: messages.slice(start, count)
        for dest, start, count in zip(destinations, starts, counts)
    }


@pytest.mark.parametrize(
    ("groups", "fan_out", "hops"), [(1, 2, 1), (30, 30, 1), (31, 30, 2), (200, 6, 3)]
)
def test_routing_delivers_all_records_within_fan_out_limit(groups, fan_out, hops):
    router, group_size = Post(groups, fan_out), 500
    targets = np.random.default_rng(1).integers(groups, size=groups * group_size)
    record_ids = np.arange(len(targets)).reshape(groups, group_size)
    sent = [
        router.parcels(records, targets[records], sender)
        for sender, records in enumerate(record_ids)
    ]
    for hop in range(2, hops + 2):
        assert max(map(len, sent)) <= fan_out
        received = split_by_destination(sent)
        assert (
            max(
                len(unpack_messages(messages, record_ids.dtype)[0])
                for messages in received.values()
            )
            < 1.5 * group_size
        )
        if hop <= router.hops:
            sent = [
                router._repacked(hop, dest, messages)
                for dest, messages in received.items()
            ]
    for target in range(groups):
        records, senders = unpack_messages(received[target], record_ids.dtype)
        assert sorted(records) == list(np.flatnonzero(targets == target))
        assert (senders == records // group_size).all()


def test_repeated_string_removal_matches_reference_with_multi_hop_routing(spark):
    texts = [
        f"{generate_prose(i, 30)} {generate_prose(-(i % 7), 20)}" for i in range(100)
    ]
    deduplicated_df = remove_repeated_strings(
        make_documents_df(spark, texts), chunk_bytes=2_000, fan_out=5
    )
    assert by_id(deduplicated_df, "removed", "kept") == remove_repeated_spans(
        dict(enumerate(texts)), 50
    )
