"""Store texts as independent zstandard frames that can be split and reordered without full decompression.

A framed text consists of two columns: ``frames``, and ``ends``, the end offset of each frame in code points. Frames
never split a character, and concatenating a text's frames yields a standard zstandard stream of its UTF-8 bytes.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FRAME_CHARS = 4_096
FRAMED_SCHEMA = "frames array<binary>, ends array<long>"
OUTPUT_BATCH_ROWS = 256


class Framed(NamedTuple):
    frames: list[bytes]
    ends: list[int]

    @classmethod
    def joining(cls, parts: Iterable["Framed"]) -> "Framed":
        """Concatenate framed texts without decompressing or modifying any frame."""
        frames, ends = [], [0]
        for part in parts:
            frames += part.frames
            ends += [ends[-1] + end for end in part.ends]
        return cls(frames, ends[1:])


class FrameCodec:
    """Per-task codec for framed texts. Holds one decompressed frame at a time, or only the frames being split."""

    def __init__(self) -> None:
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, text: str, frame_chars: int = FRAME_CHARS) -> Framed:
        chunks = [
            text[start : start + frame_chars]
            for start in range(0, len(text), frame_chars)
        ]
        return Framed(
            [self._compress(chunk.encode()) for chunk in chunks],
            list(accumulate(map(len, chunks))),
        )

    def stream(self, frames: list[bytes]) -> Iterator[bytes]:
        return map(self._decompress, frames)

    def sha256(self, frames: list[bytes]) -> str:
        digest = hashlib.sha256()
        for chunk in self.stream(frames):
            digest.update(chunk)
        return digest.hexdigest()

    def split(self, text: Framed, offsets: Sequence[int]) -> list[Framed]:
        """Split the text at ascending offsets, decompressing only the frames that an offset falls inside."""
        starts = [0, *text.ends]
        decode_frame = cache(lambda i: self._decompress(text.frames[i]).decode())

        def slice_text(start: int, end: int) -> Framed:
            def slice_frame(i: int) -> bytes:
                if start <= starts[i] and text.ends[i] <= end:
                    return text.frames[i]
                return self._compress(
                    decode_frame(i)[
                        max(start - starts[i], 0) : end - starts[i]
                    ].encode()
                )

            indices = (
                range(bisect_right(text.ends, start), bisect_left(starts, end))
                if start < end
                else ()
            )
            return Framed(
                [slice_frame(i) for i in indices],
                [min(text.ends[i], end) - start for i in indices],
            )

        return [
            slice_text(start, end) for start, end in pairwise([0, *offsets, starts[-1]])
        ]

    def find(self, text: Framed, markers: Sequence[str]) -> dict[str, int]:
        """Return the first offset of each marker present in the text, including matches across frame boundaries."""
        offsets = {}
        window = ""
        overlap = max(map(len, markers))
        for chunk, end in zip(self.stream(text.frames), text.ends):
            window = window[-overlap:] + chunk.decode()
            for marker in markers:
                if marker not in offsets and (position := window.find(marker)) >= 0:
                    offsets[marker] = end - len(window) + position
            if len(offsets) == len(markers):
                break
        return offsets


def _convert_batches(
    convert: Callable,
    inputs: list[str],
    added: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    convert = partial(convert, FrameCodec())
    for batch in batches:
        for start in range(0, len(batch), OUTPUT_BATCH_ROWS):
            rows = batch[start : start + OUTPUT_BATCH_ROWS]
            results = map(convert, *(rows[name].to_pylist() for name in inputs))
            rows = rows.drop_columns(inputs)
            for field, values in zip(added, zip(*results)):
                rows = rows.append_column(field, pa.array(values, field.type))
            yield rows


def map_with_codec(
    df: DataFrame, convert: Callable[..., tuple], inputs: list[str], output_ddl: str
) -> DataFrame:
    """Replace the ``inputs`` columns with the ``output_ddl`` columns, calling ``convert(codec, *values)`` per row."""
    added_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*df.drop(*inputs).schema, *added_schema])
    return df.mapInArrow(
        partial(_convert_batches, convert, inputs, to_arrow_schema(added_schema)),
        schema,
    )


def encode_frames(df: DataFrame, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Replace ``text`` with frames of ``frame_chars`` code points. Nulls yield none; invalid UTF-8 becomes U+FFFD."""
    if frame_chars < 1:
        raise ValueError(f"frame_chars must be at least 1, not {frame_chars}")
    sanitized = df.drop(*Framed._fields).withColumn(
        "text", F.make_valid_utf8(F.coalesce("text", F.lit("")))
    )
    return map_with_codec(
        sanitized,
        partial(FrameCodec.pack, frame_chars=frame_chars),
        ["text"],
        FRAMED_SCHEMA,
    )


def decode_frames(df: DataFrame) -> DataFrame:
    """Decompress frames back into a ``text`` column. The inverse of ``encode_frames``."""

    def decode_text(codec: FrameCodec, frames: list[bytes]) -> tuple[str]:
        return (b"".join(codec.stream(frames)).decode(),)

    return map_with_codec(
        df.drop("ends", "text"), decode_text, ["frames"], "text string"
    )
