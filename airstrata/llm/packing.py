"""Pack training examples into sequences using vector bin packing.

Each sequence has a limit on tokens, segments and loss tokens (those that contribute to the loss).
It is filled using the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for
vector bin packing", 2011): of the segments that still fit, pick the one whose demand vector has the
largest dot product with the remaining capacity.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import batched, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata.llm.batches import cache_per_worker, slice_by_bytes, sanitize_text
from airstrata.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TOKENIZER_SLICE_BYTES,
    WordwiseTokenizer,
)

SEQUENCE_SCHEMA = (
    "ids binary, segments array<struct<doc_id bigint, start bigint, length bigint, "
    "loss_tokens bigint, doc_tokens bigint, offset bigint>>"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


class Segment(NamedTuple):
    """A contiguous slice of one example's ids. The last `loss_tokens` contribute to the loss."""

    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    examples: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    pool_size: int = 1024,
) -> DataFrame:
    """Pack examples into one row per sequence: `sequence_id`, unpadded packed `ids` and `segments`.

    An example consists of the ids of the optional `prompt` column, which are masked from the loss,
    followed by the ids of `text` and `eos_token_id`. It is only split if it exceeds a limit by
    itself. Every id belongs to exactly one segment. Each task packs its own partition from a pool
    of `pool_size` segments, so no shuffle is needed. Sequence ids are unique but not consecutive,
    and depend on the input partitioning.

    A null text or prompt is treated as empty, a null `doc_id` is preserved, and rows are not
    deduplicated. Ties go to the earlier row. Other columns are ignored, and empty input yields no
    sequences.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = cache_per_worker(
        examples.sparkSession, lambda: WordwiseTokenizer(tokenizer_json)
    )
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    capacity = np.array(astuple(limits))
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()

    def generate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], TOKENIZER_SLICE_BYTES):
                doc_ids, *text_columns = batch[row_slice].columns
                encoded = (
                    get_tokenizer().encode(column).to_pylist()
                    for column in text_columns
                )
                for doc_id, prompt_ids, target_ids in zip(
                    doc_ids.to_pylist(), *encoded
                ):
                    yield from _split_example(
                        doc_id, prompt_ids, target_ids + eos_bytes, limits
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins in batched(
            _pack_stream(generate_segments(batches), capacity, pool_size), 256
        ):
            yield pa.RecordBatch.from_pylist(list(map(_build_sequence, bins)), schema)

    prompts = sanitize_text(prompt) if prompt else F.lit("")
    input_df = examples.select(
        "doc_id", prompts.alias("prompt"), sanitize_text("text").alias("text")
    )
    sequences = input_df.mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its `sequence_id` and own `ids`."""

    def with_ids(segment):
        start_byte = segment.offset * TOKEN_ID_DTYPE.itemsize + 1
        num_bytes = segment.length * TOKEN_ID_DTYPE.itemsize
        return segment.withField(
            "ids", F.substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
        )

    return sequences.select("sequence_id", F.inline(F.transform("segments", with_ids)))


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Fill bins one at a time and yield the item indices for each.

    Each column of `demands` is an item, which must fit in an empty bin. Demands and remaining space
    are normalized by capacity, and each dimension is weighted by its total demand.
    """
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.sum(axis=1) / capacity)[:, None]
    )
    unassigned = np.ones(demands.shape[1], bool)
    while unassigned.any():
        remaining_capacity = capacity.copy()
        selected = []
        fits = unassigned
        while fits.any():
            best_index = int(
                np.where(fits, remaining_capacity @ weighted_demands, -1).argmax()
            )
            selected.append(best_index)
            unassigned[best_index] = False
            remaining_capacity -= demands[:, best_index]
            fits = unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
        yield selected


def _split_example(
    doc_id: int | None, prompt_ids: bytes, target_ids: bytes, limits: SequenceLimits
) -> Iterator[Segment]:
    ids = prompt_ids + target_ids
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    start, num_tokens = 0, len(ids) // bytes_per_id
    while start < num_tokens:
        loss_start = max(start, len(prompt_ids) // bytes_per_id)
        end = min(num_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        segment_ids = ids[start * bytes_per_id : end * bytes_per_id]
        yield Segment(
            doc_id,
            start,
            end - start,
            max(end - loss_start, 0),
            num_tokens,
            segment_ids,
        )
        start = end


def _pack_stream(
    segments: Iterator[Segment], capacity: np.ndarray, pool_size: int
) -> Iterator[list[Segment]]:
    """Pack a stream of segments into bins using a bounded pool.

    The pool is refilled once half of it is packed, so only the last bins run short of candidates.
    """
    pool = []
    while pool := pool + list(islice(segments, pool_size - len(pool))):
        demands = np.array(
            [(segment.length, 1, segment.loss_tokens) for segment in pool]
        ).T.copy()
        assigned = set()
        for selected in pack_bins_by_dot_product(demands, capacity):
            yield [pool[index] for index in selected]
            assigned.update(selected)
            if len(pool) == pool_size and 2 * len(assigned) >= pool_size:
                break
        pool = [segment for index, segment in enumerate(pool) if index not in assigned]


def _build_sequence(segments: Iterable[Segment]) -> dict:
    ids, segment_records = b"", []
    for segment in segments:
        segment_records.append(
            segment._asdict() | {"offset": len(ids) // TOKEN_ID_DTYPE.itemsize}
        )
        ids += segment.ids
    return {"ids": ids, "segments": segment_records}
