"""Sequence packing using best-fit decreasing (Ding et al., 2024).

Pieces are processed in descending order of length, and each is assigned to the sequence with the
smallest remaining capacity that fits it. A segment tree finds that sequence in logarithmic time.

A piece's placement depends only on its length and its rank among pieces of that length. Spark
counts and ranks the pieces, the algorithm runs on the length histogram (at most ``capacity``
entries), and the placements are joined back to the pieces. The result matches a single sequential
pass over the corpus and avoids the wasted capacity of packing each shard separately.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import aliased_exprs, quoted
from shelfcast.llm.corpus import working_tables
from shelfcast.operators.running_totals import add_running_totals
from shelfcast.schemas import BIGINT, build_schema
from shelfcast.session import create_small_dataframe


class Placement(NamedTuple):
    """Maps a rank range of equal-length pieces to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence IDs, indexed by remaining capacity with a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.greatest = [0] * (2 * self.leaves)
        self.by_room: list[list[range]] = [[] for _ in range(self.leaves)]

    def _update(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.greatest[node] = free_space if self.by_room[free_space] else 0
        while node := node // 2:
            self.greatest[node] = max(
                self.greatest[2 * node], self.greatest[2 * node + 1]
            )

    def add(self, free_space: int, sequence_ids: range) -> None:
        """Register a range of sequences that each have ``free_space`` capacity remaining."""
        if free_space and sequence_ids:
            self.by_room[free_space].append(sequence_ids)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of sequences with the smallest remaining capacity that fits ``length``."""
        if self.greatest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.greatest[2 * node] < length)
        free_space = node - self.leaves
        sequence_ids = self.by_room[free_space].pop()
        self._update(free_space)
        return free_space, sequence_ids


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit decreasing placements for a histogram of piece lengths.

    A sequence that just received a piece remains the best fit until the next piece no longer fits.
    Equal-length pieces can therefore be assigned in bulk, and each length splits at most two
    sequence ranges. The number of placements depends on ``capacity``, not on the number of pieces.
    """
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    for length in sorted(length_counts, reverse=True):
        num_placed = 0
        while num_remaining := length_counts[length] - num_placed:
            best_fit = open_sequences.take_tightest(length)
            if best_fit is None:
                num_new_sequences = -(-num_remaining // (capacity // length))
                best_fit = capacity, range(
                    num_sequences, num_sequences + num_new_sequences
                )
                num_sequences += num_new_sequences
            free_space, sequence_ids = best_fit
            pieces_per_sequence = min(free_space // length, num_remaining)
            assigned_ids = sequence_ids[: num_remaining // pieces_per_sequence]
            end_rank = num_placed + pieces_per_sequence * len(assigned_ids)
            yield Placement(
                length,
                num_placed,
                end_rank,
                assigned_ids.start,
                pieces_per_sequence,
                capacity - free_space,
            )
            open_sequences.add(free_space, sequence_ids[len(assigned_ids) :])
            open_sequences.add(free_space - pieces_per_sequence * length, assigned_ids)
            num_placed = end_rank


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, with no gaps between pieces.

    ``pieces_df`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Equal-length pieces are ordered by ``doc_id`` (nulls first), then
    ``piece``. Duplicate rows are placed separately. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    passthrough_cols = [
        name
        for name in pieces_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    row_struct = F.struct(*map(quoted, passthrough_cols)).alias("row")
    with working_tables(pieces_df.sparkSession, "pieces") as store:
        stored_df = store(
            pieces_df.select("length", F.lit(1).alias("pieces"), row_struct)
        )
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        length_counts = dict(stored_df.groupBy(valid_length).count().collect())
        if None in length_counts:
            raise ValueError(
                f"{length_counts[None]} pieces have no length from 1 to {capacity}"
            )
        order_cols = ["row.doc_id", "row.piece", F.xxhash64("row")]
        ranked_df = add_running_totals(stored_df, order_cols, ["pieces"], ["length"])

    schema = build_schema(**dict.fromkeys(Placement._fields, BIGINT))
    placements_df = create_small_dataframe(
        pieces_df.sparkSession, best_fit_decreasing(length_counts, capacity), schema
    )
    assigned_df = ranked_df.join(F.broadcast(placements_df), "length").filter(
        "running_pieces > first_rank AND running_pieces <= end_rank"
    )
    relative_rank = "(running_pieces - 1 - first_rank)"
    placement_cols = aliased_exprs(
        sequence_id=f"first_sequence + {relative_rank} div each",
        offset=f"first_offset + {relative_rank} % each * length",
    )
    return assigned_df.select("row.*", *placement_cols)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    output_cols = aliased_exprs(
        ids="reduce(parts, X'', (ids, part) -> concat(ids, part.ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )
    return (
        packed_df.groupBy("sequence_id").agg(parts).select("sequence_id", *output_cols)
    )
