"""Parse CSV files of any size into numbered records in parallel, with support for multiline quoted fields.

Spark's CSV reader reads a multiline file in a single task, because a task can't know whether its split starts
inside quotes. This module first summarizes each file chunk (the ``piece`` column) for both possible quote states:
how many records would start in it, and whether it would end inside quotes. A prefix scan over these summaries
then resolves each chunk's actual quote state and first record number.

Chunks with one record per line are numbered without a shuffle. The other chunks are shuffled once,
with continuation lines grouped with the chunk where their record started. Files are read once.

Records follow RFC 4180, with LF or CRLF line endings, and empty lines are skipped. Quoting starts only
at the beginning of a field, so the inch mark in ``12" pipe`` is treated as a literal.
"""

from codecs import BOM_UTF8
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendsort.operators.lookup import SizedTable, lookup, materialize_and_measure
from spendsort.operators.ordering import number_rows, with_running_total
from spendsort.session import materialize
from spendsort.sources.delimited import DEFAULT_ENCODING, ENCODINGS
from spendsort.sources.lines import read_lines
from spendsort.sources.records import (
    NO_HEADER,
    REPEATED_COLUMN,
    UNDECODABLE,
    UNKNOWN_ENCODING,
    WRONG_FIELD_COUNT,
)

_QUOTED = '(?:[^"]++|"")*+'
FIELD = f'(?:"{_QUOTED}"?)?+[^,]*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:{FIELD},)*+"{_QUOTED}\z'
# Per-line bit flags: ends inside quotes if it starts outside, ends outside if it starts inside, or is empty.
_OPENS, _CLOSES, _EMPTY, _EFFECT_BITS = 1, 2, 4, 3
_PIECE = ["file_id", "piece"]


@dataclass(frozen=True)
class CsvScan:
    """Scanned ``files``, each with a ``header`` or ``problem``, and record ``texts`` keyed by ``file_id`` and ``record_no``."""

    files: SizedTable
    texts: DataFrame

    @classmethod
    def of(cls, listing: DataFrame) -> "CsvScan":
        """Scan the listed files, each in its declared encoding. A single undecodable byte invalidates the file."""
        codecs = F.create_map(
            *(F.lit(name) for pair in ENCODINGS.items() for name in pair)
        )
        codec = codecs[F.coalesce("file_encoding", F.lit(DEFAULT_ENCODING))].alias(
            "codec"
        )
        files = materialize(
            listing.select("file_id", "file_path", "location", "size_bytes", codec)
        )
        lines = materialize(
            read_lines(files).withColumn("effect", _quote_state_flags(F.col("text")))
        )
        chunks = materialize_and_measure(
            _assign_record_offsets(_summarize_chunks(lines))
        )
        records = _build_records(lines, chunks)
        file_summaries = _summarize_files(
            files, chunks.rows, records.where(F.col("record_no") == 0)
        )
        return cls(
            materialize_and_measure(file_summaries),
            records.where(F.col("record_no") > 0),
        )

    def refusing(self, problem: Column) -> "CsvScan":
        """Return a copy that rejects files where ``problem`` is non-null. Existing errors take precedence."""
        checked_files = self.files.rows.withColumn(
            "problem", F.coalesce("problem", problem)
        )
        return replace(self, files=replace(self.files, rows=checked_files))

    def with_distinct_names(self) -> "CsvScan":
        """Reject files with a missing header or duplicate column names."""
        n_distinct = F.size(F.array_distinct("header"))
        return self.refusing(
            F.when(n_distinct == 0, NO_HEADER).when(
                n_distinct < F.size("header"), REPEATED_COLUMN
            )
        )

    def positioned(self) -> "CsvScan":
        """Add each file's record offset, ``n_earlier``: the number of data records in preceding files by path."""
        n_data_rows = F.greatest(F.col("n_records") - 1, F.lit(0))
        totals = with_running_total(
            number_rows(self.files.rows, ["file_path", "file_id"]),
            [],
            n_data_rows,
            "n_so_far",
        )
        offset = (F.col("n_so_far") - n_data_rows).alias("n_earlier")
        return replace(
            self,
            files=materialize_and_measure(
                totals.select(*self.files.rows.columns, offset)
            ),
        )

    def file_rows(self) -> DataFrame:
        """Return the file-level rows of a parsed table, with each file's header in ``fields``."""
        record_no = F.lit(0).cast("long").alias("record_no")
        return self.files.rows.select(
            "file_id",
            "file_path",
            record_no,
            "problem",
            F.col("header").alias("fields"),
        )

    def records(self, *details: Column) -> DataFrame:
        """Return records from valid files, with ``file_path``, the header ``width`` and header-derived ``details``."""
        valid_files = replace(
            self.files, rows=self.files.rows.where(F.isnull("problem"))
        )
        file_metadata = valid_files.select(
            "file_id", "file_path", F.size("header").alias("width"), *details
        )
        key_counts = self.files.rows.withColumnRenamed("n_records", "count")
        return lookup(self.texts, file_metadata, ["file_id"], "inner", key_counts)

    def split_records(self, *details: Column) -> DataFrame:
        """Parse :meth:`records` into ``fields``, setting ``problem`` if the field count differs from the header's."""
        parsed_df = (
            self.records(*details)
            .withColumn("fields", split_fields(F.col("text")))
            .drop("text")
        )
        return parsed_df.withColumn(
            "problem", F.when(F.size("fields") != F.col("width"), WRONG_FIELD_COUNT)
        )


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing CSV quoting and otherwise preserving the values."""
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})")),
        unquoted,
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    inner, rest = (
        F.regexp_extract(field, f'(?s)"({_QUOTED})"?(.*)', group) for group in (1, 2)
    )
    return F.when(
        field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
    ).otherwise(field)


def _quote_state_flags(line: Column) -> Column:
    opens, stays_inside = (
        text.rlike(_ENDS_INSIDE_QUOTES).cast("int")
        for text in (line, F.concat(F.lit('"'), line))
    )
    quote_flags = _OPENS * opens + _CLOSES * (1 - stays_inside)
    return (
        F.when(line.contains('"'), quote_flags)
        .when(line.isin("", "\r"), _EMPTY)
        .otherwise(0)
    )


def _has_any_flag(flags: Column, mask: int) -> Column:
    return flags.bitwiseAND(mask) > 0


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Compute each chunk's record count and final quote state when starting ``from_outside`` and ``from_inside``."""
    flags = F.col("effect")
    chunks = lines.groupBy(*_PIECE).agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.min(F.when(_has_any_flag(flags, _CLOSES), F.col("line_no"))).alias(
            "first_closing"
        ),
        F.bool_or(_has_any_flag(flags, _OPENS | _EMPTY)).alias("is_irregular"),
        F.bool_or(F.isnull("text")).alias("is_undecodable"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sort_array(
            F.collect_list(
                F.when(flags > 0, F.shiftleft("line_no", _EFFECT_BITS) + flags)
            )
        ).alias("marks"),
    )

    def make_state(in_quotes: Column, next_line: Column, n_records: Column) -> Column:
        return F.struct(
            in_quotes.alias("inside"),
            next_line.alias("next_line"),
            n_records.alias("n_records"),
        )

    def update_state(acc: Column, marker: Column) -> Column:
        next_line = F.shiftright(marker, _EFFECT_BITS) + 1
        n_started = F.when(acc["inside"], 0).otherwise(
            next_line - acc["next_line"] - _has_any_flag(marker, _EMPTY).cast("int")
        )
        in_quotes = F.when(acc["inside"], ~_has_any_flag(marker, _CLOSES)).otherwise(
            _has_any_flag(marker, _OPENS)
        )
        return make_state(in_quotes, next_line, acc["n_records"] + n_started)

    # Append an empty-line sentinel so that unflagged lines after the last marker are counted.
    markers = F.array_append(
        "marks", F.shiftleft(F.col("last_line") + 1, _EFFECT_BITS) + _EMPTY
    )
    final_states = {
        name: F.aggregate(
            markers,
            make_state(F.lit(in_quotes), F.col("first_line"), F.lit(0).cast("long")),
            update_state,
        )
        for name, in_quotes in (("from_outside", False), ("from_inside", True))
    }
    return chunks.withColumns(final_states).drop("marks")


def _with_quote_state(
    rows: DataFrame, window: WindowSpec, from_outside: Column, from_inside: Column
) -> DataFrame:
    """Add ``begins_inside``, given whether each row ends inside quotes when starting outside or inside them.

    A row preserves, toggles or sets the quote state, so the current state is the last value set,
    flipped once for each subsequent toggle.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    toggles_df = rows.withColumn(
        "n_swaps", F.count_if(from_outside & ~from_inside).over(preceding)
    )
    last_set = F.last(
        F.when(
            from_outside == from_inside, from_outside.cast("int") + F.col("n_swaps")
        ),
        True,
    )
    in_quotes = (
        F.coalesce(last_set.over(preceding), F.lit(0)) + F.col("n_swaps")
    ) % 2 == 1
    return toggles_df.withColumn("begins_inside", in_quotes).drop("n_swaps")


def _assign_record_offsets(summaries: DataFrame) -> DataFrame:
    """Add each chunk's offset, ``first_record``, and that of the last preceding chunk to start a record, ``continued``."""
    window = Window.partitionBy("file_id").orderBy("piece")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    final_state = F.when(F.col("begins_inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    return (
        _with_quote_state(
            summaries, window, F.col("from_outside.inside"), F.col("from_inside.inside")
        )
        .withColumn("n_records", final_state["n_records"])
        .withColumn(
            "first_record", F.coalesce(F.sum("n_records").over(preceding), F.lit(0))
        )
        .withColumn(
            "continued",
            F.max(F.when(F.col("n_records") > 0, F.col("first_record"))).over(
                preceding
            ),
        )
        .withColumn("is_irregular", F.col("is_irregular") | F.col("begins_inside"))
        .drop("from_outside", "from_inside")
    )


def _build_records(lines: DataFrame, pieces: SizedTable) -> DataFrame:
    """Assemble lines into numbered records with their raw ``text``. The header is record 0."""
    joined_df = lines.drop("n_bytes").join(pieces.for_join, _PIECE)
    record_no = (F.col("first_record") + F.col("line_no") - F.col("first_line")).alias(
        "record_no"
    )
    records = joined_df.where("NOT is_irregular").select("file_id", record_no, "text")
    if not pieces.rows.where("is_irregular").isEmpty():
        records = records.union(
            materialize(_join_multiline_records(joined_df.where("is_irregular")))
        )
    text = F.col("text")
    return records.withColumn(
        "text",
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text),
    )


def _join_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records, grouping each line with the chunk in which its record starts."""
    is_continuation = F.col("begins_inside") & (
        F.col("line_no") <= F.coalesce("first_closing", "last_line")
    )
    first_record = (
        F.when(is_continuation, F.col("continued"))
        .otherwise(F.col("first_record"))
        .alias("first_record")
    )
    record_lines = lines.where(is_continuation | (F.col("n_records") > 0))
    keyed_lines = record_lines.select(
        *_PIECE, "line_no", first_record, "effect", "text"
    )

    window = Window.partitionBy("file_id", "first_record").orderBy("piece", "line_no")
    flags = F.col("effect")
    quote_state_df = _with_quote_state(
        keyed_lines,
        window,
        _has_any_flag(flags, _OPENS),
        ~_has_any_flag(flags, _CLOSES),
    )
    starts_record = ~F.col("begins_inside") & ~_has_any_flag(flags, _EMPTY)
    n_started = F.count_if(starts_record).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered_df = quote_state_df.withColumn(
        "record_no", F.col("first_record") + n_started - 1
    )

    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("piece", "line_no", "text")))["text"], "\n"
    )
    by_record = numbered_df.where(starts_record | F.col("begins_inside")).groupBy(
        "file_id", "first_record", "record_no"
    )
    return by_record.agg(text.alias("text")).drop("first_record")


def _summarize_files(
    files: DataFrame, pieces: DataFrame, headers: DataFrame
) -> DataFrame:
    totals = pieces.groupBy("file_id").agg(
        F.bool_or("is_undecodable").alias("is_undecodable"),
        *(F.sum(n).alias(n) for n in ("n_bytes", "n_records")),
    )
    joined_df = (
        files.join(totals, "file_id", "left")
        .join(headers, "file_id", "left")
        .fillna(0, ["n_bytes", "n_records"])
    )
    # Spark's scan strips a UTF-8 BOM regardless of encoding. Detect this by comparing bytes read with the file size.
    bom_stripped = (F.col("size_bytes") > F.col("n_bytes")) & (
        F.col("codec") != "utf-8"
    )
    bom_stripped &= ~F.col("location").endswith(".gz")
    is_undecodable = F.col("is_undecodable") | bom_stripped & (
        F.col("codec") == "us-ascii"
    )
    problem = F.when(F.isnull("codec"), UNKNOWN_ENCODING).when(
        is_undecodable, UNDECODABLE
    )
    text = F.when(
        bom_stripped, F.concat_ws("", F.lit(BOM_UTF8.decode("latin-1")), "text")
    ).otherwise(F.col("text"))
    header = F.when(problem.isNull(), F.coalesce(split_fields(text), F.array()))
    return joined_df.select(
        "file_id",
        "file_path",
        "n_records",
        problem.alias("problem"),
        header.alias("header"),
    )
