"""Generate fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) from compressed text.

The corpus is encoded into compressed frames once and can be stored in that format. For each seed, Spark samples the
layout and two split points from the id and text length alone. A task then decompresses at most two frames per text
and passes the rest through unchanged. There is no shuffle, and task retries produce the same rows.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import select_id_and_text
from fleetgauge.llm.text_frames import (
    FRAME_CHARS,
    FRAMED_SCHEMA,
    FrameCodec,
    Framed,
    map_with_codec,
    encode_frames,
)

PREFIX, MIDDLE, SUFFIX = range(3)
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN_FORM = "plain"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of texts are transformed, and ``spm_percent`` of those use the suffix-first layout.

    ``sentinels`` mark the prefix, middle and suffix. No sentinel may contain another or end with the start of any
    sentinel, so that adjacent text cannot combine with one to form a spurious second sentinel.
    """

    seed: int = 0
    percent: int = 50
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError(f"Shares must lie between 0 and 100: {self}")
        has_nesting = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        )
        if len(self.sentinels) != 3 or has_nesting or has_overlap:
            raise ValueError(
                f"Three sentinels are needed that cannot overlap: {self.sentinels}"
            )


def frame_documents(
    documents: DataFrame, config: InfillingConfig, frame_chars: int = FRAME_CHARS
) -> DataFrame:
    """Return each row's ``doc_id``, text frames and ``has_sentinel`` flag, reusable across seeds and FIM rates."""
    has_sentinel = reduce(or_, map(F.col("text").contains, config.sentinels))
    return encode_frames(
        select_id_and_text(documents).withColumn("has_sentinel", has_sentinel),
        frame_chars,
    )


def _sample_form_and_splits(
    framed_docs: DataFrame, config: InfillingConfig
) -> DataFrame:
    def sample_uint32(index: int) -> Column:
        return F.conv(F.substring("digest", 8 * index + 1, 8), 16, 10).cast("long")

    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    ).alias("digest")
    length = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_chars")
    sampling_inputs = framed_docs.select(
        "doc_id", "has_sentinel", *Framed._fields, digest, length
    )
    is_fim = (
        (F.col("n_chars") > 0)
        & ~F.col("has_sentinel")
        & (sample_uint32(2) % 100 < config.percent)
    )
    form = (
        F.when(is_fim & (sample_uint32(3) % 100 < config.spm_percent), "spm")
        .when(is_fim, "psm")
        .otherwise(PLAIN_FORM)
    )
    split_a, split_b = (
        sample_uint32(index) % (F.col("n_chars") + 1) for index in (0, 1)
    )
    return sampling_inputs.select(
        "doc_id",
        "n_chars",
        form.alias("form"),
        F.when(is_fim, F.least(split_a, split_b)).alias("prefix_chars"),
        F.when(is_fim, F.abs(split_a - split_b)).alias("middle_chars"),
        *Framed._fields,
    )


def _apply_fim_layout(
    sentinels: tuple,
    codec: FrameCodec,
    frames: list,
    ends: list,
    form: str,
    cuts: list[int],
) -> Framed:
    if form == PLAIN_FORM:
        return Framed(frames, ends)
    parts = codec.split(Framed(frames, ends), cuts)
    return Framed.joining(
        segment
        for part in LAYOUTS[form]
        for segment in (codec.pack(sentinels[part]), parts[part])
    )


def _undo_fim_layout(
    sentinels: tuple, codec: FrameCodec, frames: list, ends: list, form: str
) -> Framed:
    """Restore the original text from the example and its ``form`` alone, locating the parts by their sentinels."""
    example = Framed(frames, ends)
    if form == PLAIN_FORM:
        return example
    markers = [sentinels[part] for part in LAYOUTS[form]]
    offsets = codec.find(example, markers)
    segments = codec.split(
        example,
        [
            pos
            for marker in markers
            for pos in (offsets[marker], offsets[marker] + len(marker))
        ],
    )
    parts = dict(zip(LAYOUTS[form], segments[2::2]))
    return Framed.joining(parts[part] for part in (PREFIX, MIDDLE, SUFFIX))


def _compute_digests(
    sentinels: tuple, codec: FrameCodec, frames: list, ends: list, form: str
) -> tuple[str, str]:
    return codec.sha256(frames), codec.sha256(
        _undo_fim_layout(sentinels, codec, frames, ends, form).frames
    )


def _convert_by_form(
    df: DataFrame, convert: partial, output_schema: str, **extra_cols: Column
) -> DataFrame:
    input_cols = {"layout": F.col("form"), **extra_cols}
    return map_with_codec(
        df.withColumns(input_cols),
        convert,
        [*Framed._fields, *input_cols],
        output_schema,
    )


def fill_in_middle(framed_docs: DataFrame, config: InfillingConfig) -> DataFrame:
    """Generate one frame-encoded example per row of ``frame_documents``. Decode with ``text_frames.decode_frames``.

    Returns ``doc_id``, ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars``, ``frames`` and ``ends``. The 'psm'
    form is prefix, suffix, middle, each preceded by its sentinel; 'spm' puts the suffix first. A 'plain' text is
    unchanged and has null part lengths. Sampling is derived from the SHA-256 of ``seed:doc_id``.

    Null or empty texts, texts containing a sentinel and rows with a null id stay plain. Duplicate rows produce duplicate
    examples. Equal split points give an empty middle. Texts are never truncated, and empty input gives empty output.
    """
    cuts = F.array("prefix_chars", F.col("prefix_chars") + F.col("middle_chars"))
    return _convert_by_form(
        _sample_form_and_splits(framed_docs, config),
        partial(_apply_fim_layout, config.sentinels),
        FRAMED_SCHEMA,
        cuts=cuts,
    )


def restore_original_texts(examples: DataFrame, config: InfillingConfig) -> DataFrame:
    """Replace each example's frames with those of its original text."""
    return _convert_by_form(
        examples, partial(_undo_fim_layout, config.sentinels), FRAMED_SCHEMA
    )


def with_digests(examples: DataFrame, config: InfillingConfig) -> DataFrame:
    """Replace the frames with SHA-256 digests of each example and its restored text, streamed frame by frame."""
    return _convert_by_form(
        examples,
        partial(_compute_digests, config.sentinels),
        "output_sha256 string, restored_sha256 string",
    )
