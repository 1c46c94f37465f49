"""Pack tokenized documents into training sequences with bounded-space online bin packing.

Each task keeps a fixed number of windows (bins) open. A document goes into the fullest window it
fits in; if there is none, the fullest is closed and a new one opened (Csirik and Johnson, "Bounded
Space On-Line Bin Packing: Best Is Better than First", 2001). Windows still open when a task ends
are merged with the leftovers of other tasks. Only those leftovers are shuffled.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rentledger.llm.tasks import share, split_batches, whole_text
from rentledger.llm.tokenizer import ID_TYPE, DocumentEncoder
from rentledger.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
MAX_OPEN_WINDOWS = 64
MAX_PADDING = 32
MERGED_TASKS = 4

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_BYTES_PER_ID = ID_TYPE.itemsize


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
    open_windows: int = MAX_OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
    merged_tasks: int = MERGED_TASKS,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them, returning one row per piece.

    A piece is a slice of ``length`` tokens from position ``start`` of document ``doc_id``, which
    has ``doc_tokens`` tokens in total. It is placed at ``offset`` in sequence ``sequence_id``.
    ``ids`` holds its token ids as little-endian unsigned 32-bit integers. Sequence ids are not
    consecutive, and which documents share a sequence depends on the partitioning.

    A document is split only if it is longer than a sequence, or to fill a window that would close
    with more than ``max_padding`` free slots. At most one sequence per ``merged_tasks`` tasks
    therefore exceeds that padding. A null or empty text is encoded as just ``end_id``, and rows
    with null or duplicate ids are still packed. Ties between windows go to the older one. Other
    columns are ignored, and empty input gives empty output.
    """
    if min(sequence_length, open_windows, merged_tasks) < 1 or max_padding < 0:
        raise ValueError(
            "lengths and counts must be positive, and padding not negative"
        )
    encoder = share(docs.sparkSession, DocumentEncoder(tokenizer_file, end_id))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        windows = OpenWindows(sequence_length, open_windows, max_padding)
        closed_windows = windows.place_all(_tokenize_documents(batches, encoder.value))
        yield from _windows_to_batches(
            closed_windows, itertools.count(2 * partition_id << 32)
        )
        # A negative sequence id marks a leftover and serves as the grouping key for the merge.
        yield from _windows_to_batches(
            windows.leftovers(), itertools.repeat(~(partition_id // merged_tasks))
        )

    def merge_leftovers(key: tuple[pa.Scalar], leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in Piece._fields),
        ]
        columns = leftovers.sort_by(sort_keys).select(Piece._fields).to_pydict()
        windows = OpenWindows(sequence_length, open_windows * merged_tasks, max_padding)
        closed_windows = itertools.chain(
            windows.place_all(map(Piece, *columns.values())), windows.drain()
        )
        sequence_ids = itertools.count(2 * ~key[0].as_py() + 1 << 32)
        return pa.Table.from_batches(
            _windows_to_batches(closed_windows, sequence_ids), _PIECES_SCHEMA
        )

    texts_df = docs.select(col(id_column).cast("bigint"), whole_text(text_column)).toDF(
        "id", "text"
    )
    packed_df = materialize(
        texts_df.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))
    )
    leftover_groups = packed_df.where("sequence_id < 0").groupBy("sequence_id")
    merged_df = leftover_groups.applyInArrow(merge_leftovers, packed_df.schema)
    return packed_df.where("sequence_id >= 0").unionByName(merged_df)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded token count and piece offsets.

    A sequence is padded to ``sequence_length`` unless its unpadded length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    padding = lit(pad_id.to_bytes(_BYTES_PER_ID, "little") * sequence_length)
    unpadded_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    ids = concat(
        unpadded_ids, substring(padding, 1, (_BYTES_PER_ID * pad_length).cast("int"))
    )
    offsets = col("parts.offset").alias("offsets")
    return sequences_df.select("sequence_id", "n_tokens", offsets, ids.alias("ids"))


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _BYTES_PER_ID

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * _BYTES_PER_ID : end * _BYTES_PER_ID],
        )


class OpenWindows:
    """Up to ``limit`` open windows, sorted by ascending free space, oldest first on ties."""

    def __init__(self, capacity: int, limit: int, max_padding: int) -> None:
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self._rooms: list[int] = []
        self._windows: list[list[Piece]] = []

    def place_all(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack documents in input order, yielding each window as it closes."""
        for document in documents:
            for start in range(0, document.length, self._capacity):
                yield from self._place(document.part(start, start + self._capacity))

    def leftovers(self) -> list[list[Piece]]:
        return self._windows

    def drain(self) -> Iterator[list[Piece]]:
        """Close all windows, filling any that exceed the padding limit from the emptiest window."""
        while self._windows:
            free_space, window = self._take(0)
            while free_space > self._max_padding and self._windows:
                donor_free_space, donor = self._take(-1)
                piece = donor.pop()
                num_moved = min(free_space, piece.length)
                window.append(piece.part(0, num_moved))
                free_space -= num_moved
                if num_moved < piece.length:
                    donor.append(piece.part(num_moved, piece.length))
                if donor:
                    self._put(donor_free_space + num_moved, donor)
            yield window

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        if (
            len(self._rooms) == self._limit
            and self._rooms[-1] < piece.length < self._capacity
        ):
            free_space, fullest = self._take(0)
            if free_space > self._max_padding:
                fullest.append(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length)
            yield fullest
        best_fit = bisect.bisect_left(self._rooms, piece.length)
        free_space, window = (
            self._take(best_fit)
            if best_fit < len(self._rooms)
            else (self._capacity, [])
        )
        window.append(piece)
        if free_space == piece.length:
            yield window
        else:
            self._put(free_space - piece.length, window)

    def _take(self, index: int) -> tuple[int, list[Piece]]:
        return self._rooms.pop(index), self._windows.pop(index)

    def _put(self, free_space: int, window: list[Piece]) -> None:
        index = bisect.bisect_right(self._rooms, free_space)
        self._rooms.insert(index, free_space)
        self._windows.insert(index, window)


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[Piece]:
    for batch in split_batches(batches, "text"):
        for doc_id, ids in zip(
            batch["id"].to_pylist(), encoder.encode(batch["text"]).to_pylist()
        ):
            yield Piece(doc_id, 0, len(ids) // _BYTES_PER_ID, ids)


def _windows_to_batches(
    windows: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    windows_with_ids = zip(sequence_ids, windows)
    while chunk := list(itertools.islice(windows_with_ids, 256)):
        rows = []
        for sequence_id, window in chunk:
            offsets = itertools.accumulate(
                (piece.length for piece in window), initial=0
            )
            for p, offset in zip(window, offsets):
                rows.append(
                    (
                        p.doc_id,
                        p.start,
                        p.length,
                        p.doc_tokens,
                        sequence_id,
                        offset,
                        p.ids,
                    )
                )
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PIECES_SCHEMA
        )
