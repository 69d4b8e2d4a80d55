"""Fingerprint documents with invertible Bloom lookup tables (IBLTs) of their paragraphs, using only Spark built-ins.

Each paragraph digest is hashed to one cell in each of three subtables. A cell holds a count, the XOR of its digests and
the XOR of their checksums. Subtracting two tables cancels all shared paragraphs, regardless of document length. The
difference is decoded by peeling: a digest is read from a pure cell (one with a single digest) and removed from its
other cells, which may become pure in turn (Goodrich and Mitzenmacher, "Invertible Bloom lookup tables", 2011; Eppstein
et al., "What's the difference?", SIGCOMM 2011). If peeling stalls, the difference is too large for the table, and
decoding is retried with larger tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    floor,
    forall,
    lit,
    nvl,
    pmod,
    raise_error,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ringlink.llm.frames import let, temp_column_name

DEFAULT_NUM_CELLS = 24

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 3
_MAX_ATTEMPTS = 16
_MAX_PEELS = 24
_LOW_32_MASK = (1 << 32) - 1
_CELL = "struct<count: int, digests: bigint, checksums: bigint>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit hashes of a text's lines, trimming whitespace and skipping blank lines."""
    lines = transform(
        split(nvl(text, lit("")), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def _cell(count: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checksums")
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 24)


def _entries(digests: Column, count: int) -> Column:
    return transform(
        digests, lambda digest: _cell(lit(count), digest, _checksum(digest))
    )


def _combine_cells(left: Column, right: Column, *, subtract: bool = False) -> Column:
    count = (
        left["count"] - right["count"] if subtract else left["count"] + right["count"]
    )
    return _cell(
        count,
        *(left[name].bitwiseXOR(right[name]) for name in ("digests", "checksums")),
    )


def _build_sketch_table(entries: Column, num_cells: Column) -> Column:
    """Aggregate ``entries``, an array of single-digest cells, into an IBLT.

    Each sort key packs a cell index into its high 32 bits and a 1-based entry index into its low 32 bits. Sorting the
    keys together with one sentinel per cell (entry index 0) groups the entries by cell, so the cost is near linear
    rather than O(cells * entries).
    """
    width = floor(num_cells / _NUM_SUBTABLES)

    def build_table(entries: Column) -> Column:
        def build_sort_keys(entry: Column, index: Column) -> Column:
            cell_ids = (
                pmod(xxhash64(lit(n), entry["digests"]), width) + n * width
                for n in range(_NUM_SUBTABLES)
            )
            return array(*(shiftleft(cell_id, 32) + index + 1 for cell_id in cell_ids))

        def aggregate_cell(
            keys: Column, sentinel_pos: Column, next_sentinel_pos: Column
        ) -> Column:
            def add_entry(acc: Column, key: Column) -> Column:
                return _combine_cells(
                    acc, entries[key.bitwiseAND(_LOW_32_MASK).cast("int") - 1]
                )

            empty_cell = _cell(lit(0), lit(0), lit(0)).cast(_CELL)
            return aggregate(
                F.slice(keys, sentinel_pos + 2, next_sentinel_pos - sentinel_pos - 1),
                empty_cell,
                add_entry,
            )

        def aggregate_by_cell(keys: Column) -> Column:
            sentinel_positions = transform(
                keys,
                lambda key, i: when(key.bitwiseAND(_LOW_32_MASK) == 0, i).otherwise(-1),
            )
            return let(
                array_remove(sentinel_positions, -1),
                lambda pos: zip_with(
                    F.slice(pos, 1, num_cells),
                    F.slice(pos, 2, num_cells),
                    lambda a, b: aggregate_cell(keys, a, b),
                ),
            )

        sentinels = sequence(
            lit(0).cast("bigint"), shiftleft(num_cells.cast("bigint"), 32), lit(1 << 32)
        )
        return let(
            sort_array(concat(sentinels, flatten(transform(entries, build_sort_keys)))),
            aggregate_by_cell,
        )

    return let(entries, build_table)


def build_sketch(
    digests: Column, num_cells: Column | int = DEFAULT_NUM_CELLS
) -> Column:
    """Build an IBLT from distinct ``digests`` as an array of cells. ``num_cells`` must be a multiple of 3."""
    if isinstance(num_cells, int) and (
        num_cells < _NUM_SUBTABLES or num_cells % _NUM_SUBTABLES
    ):
        raise ValueError(
            f"The number of cells must be a positive multiple of {_NUM_SUBTABLES}"
        )
    return _build_sketch_table(_entries(digests, 1), lit(num_cells))


def to_fingerprint(table: Column) -> Column:
    """Serialise a document's table as comma-separated cells, each ``count.digests.checksums`` in hexadecimal."""
    fields = ("count", "digests", "checksums")
    return array_join(
        transform(
            table, lambda cell: concat_ws(".", *(F.hex(cell[name]) for name in fields))
        ),
        ",",
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse the output of :func:`to_fingerprint` back into a table."""

    def parse_cell(cell: Column) -> Column:
        count, digests, checksums = (
            conv(split(cell, r"\.")[n], 16, -10).cast("bigint") for n in range(3)
        )
        return _cell(count.cast("int"), digests, checksums)

    return transform(split(fingerprint, ","), parse_cell)


def decode_difference(old: Column, new: Column) -> Column:
    """Decode the sorted ``removed`` and ``added`` digests from two equal-sized tables. Return null if peeling stalls."""

    def find_pure_entries(table: Column, count: int) -> Column:
        pure_cells = F.filter(
            table,
            lambda cell: (cell["count"] == count)
            & (_checksum(cell.digests) == cell.checksums),
        )
        # Deduplicate on the digest: array_distinct hashes numbers, but would compare cell structs pairwise.
        return _entries(array_distinct(pure_cells["digests"]), count)

    def build_state(table: Column, decoded: Column) -> Column:
        def with_pure_entries(table: Column) -> Column:
            pure_entries = concat(
                find_pure_entries(table, 1), find_pure_entries(table, -1)
            )
            return struct(
                table.alias("table"),
                decoded.alias("found"),
                pure_entries.alias("alone"),
            )

        return let(table, with_pure_entries)

    def subtract_tables(table: Column, other: Column) -> Column:
        return zip_with(
            table, other, lambda left, right: _combine_cells(left, right, subtract=True)
        )

    def peel(state: Column, _: Column) -> Column:
        residual = subtract_tables(
            state["table"], _build_sketch_table(state["alone"], size(state["table"]))
        )
        return when(size(state["alone"]) == 0, state).otherwise(
            build_state(residual, concat(state["found"], state["alone"]))
        )

    def finish(state: Column) -> Column:
        def get_digests(count: int) -> Column:
            return sort_array(
                F.filter(state["found"], lambda cell: cell["count"] == count)["digests"]
            )

        is_empty = forall(
            state["table"], lambda cell: (cell["count"] == 0) & (cell["digests"] == 0)
        )
        return when(
            is_empty,
            struct(get_digests(1).alias("removed"), get_digests(-1).alias("added")),
        )

    initial_state = build_state(
        subtract_tables(old, new), array().cast(f"array<{_CELL}>")
    )
    initial_state = initial_state.cast(
        f"struct<table: array<{_CELL}>, found: array<{_CELL}>, alone: array<{_CELL}>>"
    )
    return aggregate(sequence(lit(1), lit(_MAX_PEELS)), initial_state, peel, finish)


def summary(text: Column, num_cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Return a struct of a text's paragraph ``digests`` and their ``table``, for use with :func:`reconcile`."""
    digests = paragraph_digests(text)
    return let(
        digests,
        lambda bound: struct(
            bound.alias("digests"), build_sketch(bound, num_cells).alias("table")
        ),
    )


def reconcile(old: Column, new: Column) -> Column:
    """Compare two :func:`summary` columns, retrying with larger tables until their difference can be decoded.

    Returns a struct of the ``removed`` and ``added`` digests, the number of ``cells`` needed, and ``likeness``: the
    Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """
    initial_size = size(old["table"])

    def try_decode(state: Column, _: Column) -> Column:
        num_cells = coalesce(state["cells"] * _GROWTH_FACTOR, initial_size)
        tables = transform(
            array(old, new),
            lambda side: when(num_cells == initial_size, side["table"]).otherwise(
                build_sketch(side["digests"], num_cells)
            ),
        )
        attempt = struct(
            num_cells.alias("cells"),
            let(tables, lambda pair: decode_difference(pair[0], pair[1])).alias(
                "found"
            ),
        )
        return when(state["found"].isNotNull(), state).otherwise(attempt)

    def finish(state: Column) -> Column:
        diff = coalesce(
            state["found"],
            raise_error("The paragraphs differ too much for the largest table"),
        )
        total_size = size(old["digests"]) + size(new["digests"])
        diff_size = size(diff["removed"]) + size(diff["added"])
        similarity = coalesce(
            try_divide(total_size - diff_size, total_size + diff_size), lit(1.0)
        )
        return diff.withField("cells", state["cells"]).withField("likeness", similarity)

    initial_state = lit(None).cast(
        "struct<cells: int, found: struct<removed: array<bigint>, added: array<bigint>>>"
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_ATTEMPTS)), initial_state, try_decode, finish
    )


def fingerprint_documents(
    docs: DataFrame, num_cells: int = DEFAULT_NUM_CELLS
) -> DataFrame:
    """Add a bounded-size ``fingerprint`` column that is identical for texts with the same set of paragraphs.

    Null, empty and blank texts produce the empty table. Rows are processed independently, and empty input yields empty
    output. Text length is unrestricted as long as the lines fit in a task's memory.
    """
    return docs.withColumn(
        "fingerprint",
        to_fingerprint(build_sketch(paragraph_digests(col("text")), num_cells)),
    )


def compare_versions(
    docs: DataFrame, *version_cols: str, num_cells: int = DEFAULT_NUM_CELLS
) -> DataFrame:
    """Compare ``text`` with its other versions in ``version_cols``, treating a null version as empty.

    Adds ``fingerprint`` and, for each version V, ``V_fingerprint`` and ``V_changes``, the result of :func:`reconcile`.
    Paragraphs are matched exactly, so any edit to a single-line text gives a ``likeness`` of 0.
    """
    summaries_col = temp_column_name()
    changes_col = temp_column_name()
    base_summary = col(summaries_col)[0]
    version_summaries = F.slice(summaries_col, 2, len(version_cols))
    output_cols = {"fingerprint": to_fingerprint(base_summary["table"])}
    for index, name in enumerate(version_cols):
        output_cols[f"{name}_fingerprint"] = to_fingerprint(
            version_summaries[index]["table"]
        )
        output_cols[f"{name}_changes"] = col(changes_col)[index]
    return (
        docs.withColumn(
            summaries_col,
            transform(
                array("text", *version_cols), lambda text: summary(text, num_cells)
            ),
        )
        .withColumn(
            changes_col,
            transform(
                version_summaries, lambda version: reconcile(base_summary, version)
            ),
        )
        .withColumns(output_cols)
        .drop(summaries_col, changes_col)
    )
