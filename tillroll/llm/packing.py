"""Pack examples into training sequences under multiple capacity limits.

An example uses capacity in three dimensions: tokens, segments and loss tokens. Sequences are filled
with the dot-product heuristic (Panigrahy et al., "Heuristics for vector bin packing", 2011): among
the examples that fit, pick the one whose demand best matches the remaining capacity.

Each task packs its own partition in chunks, so no text or tokens are shuffled and key skew has no
effect. This leaves one partially filled sequence per chunk, or about one in a thousand.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tillroll.llm.arrays import Lists, sizes_to_offsets, chunk_by_weight, concat_ranges
from tillroll.llm.columns import sanitize_text
from tillroll.llm.tasks import Columns, map_partitions
from tillroll.llm.tokenizing import default_tokenizer_path, encoder_for

_CHUNK_BYTES = 3 << 20
_SEQUENCE_BITS = 33
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one sequence.

    An example is always split if it exceeds the limits on its own. With ``min_filler``, an example
    is also split to fill a gap of at least that many tokens when no whole example fits. Set it to
    ``None`` for instruction data, to keep prompts and answers together.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    min_filler: int | None = 4

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(
                "a sequence must have room for a token, a segment and a loss token"
            )


class Placement(NamedTuple):
    """The assignment of a range of an example's tokens to a position in a sequence."""

    example: int
    start: int
    length: int
    loss_tokens: int
    sequence: int
    offset: int


def pack_examples(
    docs: DataFrame,
    limits: PackingLimits = PackingLimits(),
    prompt: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per piece with its position in a sequence.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``,
    then ``end_id``. All non-prompt tokens count toward the loss. Each piece has ``doc_id``, its
    ``start`` in the example, ``length``, ``loss_tokens`` (counted from its end), ``doc_tokens``,
    ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit
    integers. Each token belongs to exactly one piece.

    Null text is treated as empty and yields only ``end_id``. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored. Sequence ids are unique but not
    consecutive, and depend only on how rows are partitioned. The tokenizer file is read on the
    driver.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    examples = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text(prompt) if prompt else lit(""),
        sanitize_text(),
    ).toDF("doc_id", "prompt", "text")
    # Sort deterministically so that a retried task produces the same sequences.
    sorted_examples = examples.sortWithinPartitions(*examples.columns)
    with_partition_id = sorted_examples.withColumn("partition", spark_partition_id())
    return map_partitions(
        with_partition_id, partial(_pieces, tokenizer, limits, end_id), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, segment lengths and loss token counts.

    A sequence is padded to ``length``, unless its own length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "length", "loss_tokens", "ids")))
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens).cast("int")
    )
    padding = array_repeat(lit(pad_id.to_bytes(4, "little")), pad_length)
    ids = array_join(concat("parts.ids", padding).cast("array<string>"), "").cast(
        "binary"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            ids.alias("ids"),
            col("parts.length").alias("segment_lengths"),
            col("parts.loss_tokens").alias("segment_loss_tokens"),
        )
    )


def _pieces(
    tokenizer: Broadcast,
    limits: PackingLimits,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    n_sequences = 0
    for batch in batches:
        encode = encoder_for(tokenizer.value)
        base_sequence_id = batch["partition"][0].as_py() << _SEQUENCE_BITS
        sizes = pc.add(
            pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])
        )
        for chunk in chunk_by_weight(sizes.to_numpy(), _CHUNK_BYTES):
            prompts = encode(batch["prompt"][chunk])
            texts = encode(batch["text"][chunk])
            lengths = prompts.sizes + texts.sizes + 1
            offsets = sizes_to_offsets(lengths)
            ids = np.full(offsets[-1], end_id, "<u4")
            ids[concat_ranges(offsets[:-1], prompts.sizes)] = prompts.values
            ids[concat_ranges(offsets[:-1] + prompts.sizes, texts.sizes)] = texts.values

            pieces = Placement(
                *np.array(list(place_examples(lengths, prompts.sizes, limits))).T
            )
            packed_ids = ids[
                concat_ranges(offsets[pieces.example] + pieces.start, pieces.length)
            ]
            yield {
                **pieces._asdict(),
                "doc_id": batch["doc_id"][chunk].take(pieces.example),
                "doc_tokens": lengths[pieces.example],
                "sequence_id": base_sequence_id + n_sequences + pieces.sequence,
                "ids": Lists(packed_ids, sizes_to_offsets(pieces.length)).to_binary(),
            }
            n_sequences += int(pieces.sequence[-1]) + 1


def place_examples(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: PackingLimits
) -> Iterator[Placement]:
    """Greedily fill one sequence at a time, given each example's total and prompt lengths."""
    n_placed = np.zeros_like(lengths)

    def get_piece_size(
        example: int | slice, budget: int, loss_budget: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token and loss token counts of the longest next piece within both budgets."""
        prompt_remaining = np.maximum(prompt_lengths[example] - n_placed[example], 0)
        length = np.minimum(
            np.minimum(lengths[example] - n_placed[example], budget),
            prompt_remaining + loss_budget,
        )
        return length, np.maximum(length - prompt_remaining, 0)

    tokens, loss_tokens = get_piece_size(slice(None), limits.tokens, limits.loss_tokens)
    sequence = 0
    while tokens.any():
        budget, loss_budget = limits.tokens, limits.loss_tokens
        for _ in range(limits.segments):
            # Every piece uses one segment, so that dot-product term is constant and is omitted.
            scores = tokens * (budget / limits.tokens**2)
            scores += loss_tokens * (loss_budget / limits.loss_tokens**2)
            feasible_scores = scores * (
                (tokens <= budget) & (loss_tokens <= loss_budget)
            )
            example = int(
                feasible_scores.argmax() if feasible_scores.any() else scores.argmax()
            )
            length, loss_length = map(int, get_piece_size(example, budget, loss_budget))
            if not feasible_scores[example] and not (
                limits.min_filler and length >= limits.min_filler
            ):
                break
            yield Placement(
                example,
                n_placed[example],
                length,
                loss_length,
                sequence,
                limits.tokens - budget,
            )
            n_placed[example] += length
            tokens[example], loss_tokens[example] = get_piece_size(
                example, limits.tokens, limits.loss_tokens
            )
            budget, loss_budget = budget - length, loss_budget - loss_length
            if not budget:
                break
        sequence += 1
