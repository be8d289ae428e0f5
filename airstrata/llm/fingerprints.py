"""Document fingerprints as invertible Bloom lookup tables (IBLTs), using built-in Spark functions.

Each paragraph's digest is added to one cell in each of three rows. Subtracting the tables of two
versions cancels their shared digests. A digest can be read from any pure cell (one that holds a
single digest), and removing it may make other cells pure. This peeling recovers the full set
difference if the table is large enough (Goodrich and Mitzenmacher, "Invertible Bloom lookup
tables", 2011; Eppstein et al., "What's the difference?", 2011).

All functions return column expressions: no shuffle is needed, duplicate rows get identical results,
and other columns are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName, to_column, let

TABLE_ROWS = 3
FINGERPRINT_WIDTH = 8
GROWTH, MAX_ATTEMPTS = 4, 13
MAX_PEELING_PASSES = 32

# An entry is a long with the cell index in the high 32 bits and the digest position in the low 32.
HALF_WORD_MODULUS = 1 << 32


def hash_paragraphs(text: ColumnOrName, separator: str = "\n") -> Column:
    """Split text on the regex `separator` and return the distinct 64-bit paragraph digests.

    Whitespace around each paragraph is trimmed. Null, empty or blank text has no paragraphs, and
    long text is not truncated.
    """
    parts = F.split(F.coalesce(text, F.lit("")), separator)
    paragraphs = F.array_remove(
        F.transform(parts, lambda p: F.btrim(p, F.lit(" \t\r\n"))), ""
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def build_fingerprint(digests: ColumnOrName, width: int = FINGERPRINT_WIDTH) -> Column:
    """Serialize the digests' IBLT to a string of bounded size. Equal sets yield equal strings."""

    def serialize_cell(cell: Column) -> Column:
        return F.concat_ws(":", cell["count"], cell["digests"], cell["checks"])

    return F.array_join(
        F.transform(_table(_to_signed_cells(digests, 1), F.lit(width)), serialize_cell),
        " ",
    )


def compare_fingerprints(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the digests `removed` and `added` between two stored fingerprints of the same width.

    `complete` is false if the number of differing paragraphs exceeds the table's capacity, which is
    about twice the width.
    """

    def parse_cells(fingerprint: ColumnOrName) -> Column:
        fields = F.transform(
            F.split(fingerprint, " "), lambda c: F.split(c, ":").cast("array<bigint>")
        )
        return F.transform(
            fields, lambda cell: _cell(cell[0].cast("int"), cell[1], cell[2])
        )

    return _peel(_subtract_cells(parse_cells(old), parse_cells(new)))


def compare_versions(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Compare two documents' digests, returning those `removed` and `added` and a `likeness` score.

    The first attempt subtracts the fingerprints. Whenever peeling fails, both tables are rebuilt
    four times as large and with different hashes; `cells` is the size that succeeded. `likeness` is
    the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def reconcile(versions: Column) -> Column:
        def try_decode(previous: Column, width: Column) -> Column:
            peeled = _peel(
                _subtract_cells(_table(versions[0], width), _table(versions[1], width))
            )
            return F.when(previous["complete"], previous).otherwise(peeled)

        def with_similarity(diff: Column) -> Column:
            old_size = F.size(versions[0])
            similarity = F.try_divide(
                old_size - F.size(diff["removed"]), old_size + F.size(diff["added"])
            )
            return diff.withField("likeness", F.coalesce(similarity, F.lit(1.0)))

        widths = F.lit(
            [FINGERPRINT_WIDTH * GROWTH**attempt for attempt in range(MAX_ATTEMPTS)]
        )
        initial_result = _comparison_result(
            _empty_digests(), _empty_digests(), F.lit(False), F.lit(0)
        )
        return F.aggregate(widths, initial_result, try_decode, with_similarity)

    return let(F.array(_to_signed_cells(old, 1), _to_signed_cells(new, 1)), reconcile)


def _table(items: Column, width: Column) -> Column:
    """Build an IBLT by aggregating `items`, each a single-digest cell, into the table's cells.

    The items' entries are sorted together with one boundary marker per cell, so the cost grows with
    the sum of the item count and the table size rather than their product.
    """

    def build_entries(item: Column, position: Column) -> Column:
        cell_indices = (
            row * width + F.pmod(F.xxhash64(item["digests"], width, F.lit(row)), width)
            for row in range(TABLE_ROWS)
        )
        return F.array(
            *(index * HALF_WORD_MODULUS + position + 1 for index in cell_indices)
        )

    def aggregate_cells(items: Column, entries: Column, offsets: Column) -> Column:
        def add_entry(acc: Column, entry: Column) -> Column:
            return _combine_cells(
                acc, F.element_at(items, (entry % HALF_WORD_MODULUS).cast("int")), 1
            )

        def aggregate_cell(index: Column) -> Column:
            cell_entries = F.slice(
                entries, offsets[index] + 1, offsets[index + 1] - offsets[index] - 1
            )
            return F.aggregate(cell_entries, _empty_cell(), add_entry)

        return F.transform(F.sequence(F.lit(0), TABLE_ROWS * width - 1), aggregate_cell)

    def build_sorted_entries(items: Column) -> Column:
        markers = F.sequence(
            F.lit(0), TABLE_ROWS * width * HALF_WORD_MODULUS, F.lit(HALF_WORD_MODULUS)
        )
        return F.sort_array(
            F.concat(markers, F.flatten(F.transform(items, build_entries)))
        )

    def find_marker_offsets(entries: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(entries))
        return F.filter(
            positions, lambda pos: F.element_at(entries, pos) % HALF_WORD_MODULUS == 0
        )

    def build_cells(items: Column, entries: Column) -> Column:
        return let(
            find_marker_offsets(entries),
            lambda offsets: aggregate_cells(items, entries, offsets),
        )

    return let(
        items,
        lambda bound: let(
            build_sorted_entries(bound), lambda entries: build_cells(bound, entries)
        ),
    )


def _peel(difference: Column) -> Column:
    """Decode an IBLT by removing the digests of all pure cells on each pass, until none is pure."""

    def build_state(
        cells: Column, removed: Column, added: Column, stuck: bool = False
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "stuck": F.lit(stuck),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(cells: Column, sign: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == sign) & (
                cell["checks"] == _checksum(cell["digests"])
            )

        return F.array_distinct(F.filter(cells, is_pure)["digests"])

    def remove_digests(state: Column, digests: Column) -> Column:
        items = F.concat(
            _to_signed_cells(digests[0], 1), _to_signed_cells(digests[1], -1)
        )
        remaining = _subtract_cells(
            state["cells"],
            _table(items, (F.size(state["cells"]) / TABLE_ROWS).cast("int")),
        )
        next_state = build_state(
            remaining,
            F.concat(state["removed"], digests[0]),
            F.concat(state["added"], digests[1]),
        )
        terminal_state = build_state(
            state["cells"], state["removed"], state["added"], stuck=True
        )
        return F.when(
            F.size(digests[0]) + F.size(digests[1]) > 0, next_state
        ).otherwise(terminal_state)

    def run_pass(state: Column, _: Column) -> Column:
        digests = F.array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return F.when(state["stuck"], state).otherwise(
            let(digests, lambda d: remove_digests(state, d))
        )

    def finalize(state: Column) -> Column:
        complete = F.forall(state["cells"], lambda cell: cell == _empty_cell())
        return _comparison_result(
            state["removed"], state["added"], complete, F.size(state["cells"])
        )

    passes = F.sequence(F.lit(1), F.lit(MAX_PEELING_PASSES))
    return F.aggregate(
        passes,
        build_state(difference, _empty_digests(), _empty_digests()),
        run_pass,
        finalize,
    )


def _comparison_result(
    removed: Column, added: Column, complete: Column, num_cells: Column
) -> Column:
    fields = {
        "removed": removed,
        "added": added,
        "complete": complete,
        "cells": num_cells,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _subtract_cells(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda cell, other: _combine_cells(cell, other, -1))


def _combine_cells(cell: Column, other: Column, sign: int) -> Column:
    xor_sums = (cell[name].bitwiseXOR(other[name]) for name in ("digests", "checks"))
    return _cell(cell["count"] + sign * other["count"], *xor_sums)


def _to_signed_cells(digests: ColumnOrName, sign: int) -> Column:
    return F.transform(
        to_column(digests), lambda digest: _cell(F.lit(sign), digest, _checksum(digest))
    )


def _cell(count: Column, digest_xor: Column, checksum_xor: Column) -> Column:
    return F.struct(
        count.alias("count"), digest_xor.alias("digests"), checksum_xor.alias("checks")
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest)


def _empty_cell() -> Column:
    return _cell(F.lit(0), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))


def _empty_digests() -> Column:
    return F.array().cast("array<bigint>")
