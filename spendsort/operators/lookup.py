"""Skew-aware many-to-one joins against lookup tables of any size."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from spendsort.session import materialize

BROADCAST_SETTING = "spark.spendsort.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SAMPLE_SETTING = "spark.spendsort.hotKeySample"
DEFAULT_SAMPLE = 0.01
# A quarter of the broadcast limit fits enough common terms to cover most term occurrences.
_COMMON_PER_BROADCAST = 4
# The key bitmap is a table of 64-bit words, one per _KEYS_PER_WORD keys, capped at half the broadcast limit.
_KEYS_PER_WORD, _WORD_BYTES = 4, 24


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with the size statistics used to choose its join strategy."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast limit."""
        return self.n_bytes <= broadcast_limit(self.rows.sparkSession)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame for a join on a non-skewed key: broadcast if it fits, otherwise shuffled."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def select(self, *columns: Column | str, added_bytes: int = 0) -> "SizedTable":
        """Project the table; ``added_bytes`` is an upper bound on the per-row size of any new columns."""
        return replace(
            self,
            rows=self.rows.select(*columns),
            n_bytes=self.n_bytes + added_bytes * self.n_rows,
        )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates a row's in-memory size in bytes."""
    size = F.lit(8 * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += 8 * F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size


def measure_table(rows: DataFrame) -> SizedTable:
    """Compute a table's row count and estimated size in bytes in a single pass."""
    n_rows, n_bytes = rows.agg(F.count("*"), F.sum(estimate_row_bytes(rows))).first()
    return SizedTable(rows, n_rows, n_bytes or 0)


def materialize_and_measure(rows: DataFrame) -> SizedTable:
    """Materialize a table to shared storage and measure its size."""
    return measure_table(materialize(rows))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def large_constant(spark: SparkSession, value: object) -> Column:
    """Wrap a constant in a scalar subquery, so Spark doesn't copy, compare or print it like a literal in the plan."""
    return spark.createDataFrame(pa.table({"value": [value]})).scalar()


def lookup(
    facts: DataFrame,
    table: SizedTable,
    keys: Sequence[str],
    how: str = "left",
    uses: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``table`` (inner, left, semi or anti), handling skewed join keys.

    A table within the broadcast limit is broadcast. A larger one is shuffled, and each hot key that
    would overload a partition is salted: its fact rows are spread over several partitions and its
    lookup row is replicated to each. ``uses`` may supply a known ``count`` per key; otherwise hot
    keys are detected from a sample of the facts. All fact rows are joined either way.
    """
    if table.fits_broadcast:
        return facts.join(F.broadcast(table.rows), list(keys), how)

    spark = facts.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if uses is None:
        sample_fraction = float(spark.conf.get(SAMPLE_SETTING, str(DEFAULT_SAMPLE)))
        uses = facts.select(*keys, F.lit(1).alias("count")).sample(
            sample_fraction, seed=0
        )
    hot_keys = F.broadcast(
        create_small_table(
            spark, _find_hot_keys(uses, keys, n_partitions), "_key_hash long, _ways int"
        )
    )
    n_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(hot_keys, F.xxhash64(*keys) == F.col("_key_hash"), "left")
        return joined.select(*rows.columns, salt.alias("_salt"))

    # The salt must be deterministic across task retries, so exclude values that may round differently.
    stable_cols = [
        name
        for name, dtype in facts.dtypes
        if not any(t in dtype for t in ("double", "float", "map"))
    ]
    # Fact rows with a null join key never match, so they can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salted_facts = add_salt(
        facts,
        F.pmod(
            F.hash(*stable_cols), F.when(has_null_key, n_partitions).otherwise(n_salts)
        ),
    )
    replicated_table = add_salt(
        table.rows, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def lookup_terms(
    facts: DataFrame,
    vocabulary: SizedTable,
    keys: Sequence[str],
    *columns: Column | str,
    how: str = "left"
) -> DataFrame:
    """Join vocabulary ``columns`` via :func:`lookup`, detecting hot terms from ``cf`` to avoid scanning the text."""
    key_counts = (
        vocabulary.rows.select(*keys, F.col("cf").alias("count"))
        if "cf" in vocabulary.rows.columns
        else None
    )
    return lookup(facts, vocabulary.select(*keys, *columns), keys, how, key_counts)


def lookup_sparse(
    facts: DataFrame, table: SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Left-join materialized ``facts`` to a table that matches only a few of them, on a non-skewed key.

    If the table is too large to broadcast, a bitmap of its key hashes (a single-hash Bloom filter) is broadcast
    instead. Fact rows whose bit isn't set can't match, so only the remaining rows are shuffled.
    """
    max_words = broadcast_limit(facts.sparkSession) // (2 * _WORD_BYTES)
    if table.fits_broadcast or max_words < 1:
        return facts.join(table.for_join, list(keys), "left")
    key_hash = F.xxhash64(*keys)
    n_words = min(table.n_rows // _KEYS_PER_WORD + 1, max_words)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words)).alias("_word_no")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = table.rows.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_word"))
    with_bitmap = facts.select("*", word_index).join(
        F.broadcast(bitmap), "_word_no", "left"
    )
    may_match = F.zeroifnull("_word").bitwiseAND(bit_mask) != 0
    joined = (
        with_bitmap.where(may_match)
        .select(*facts.columns)
        .join(table.rows.hint("merge"), list(keys), "left")
    )
    return joined.unionByName(
        with_bitmap.where(~may_match).select(*facts.columns), allowMissingColumns=True
    )


def split_by_frequency(vocabulary: SizedTable) -> tuple[SizedTable, SizedTable] | None:
    """Split a vocabulary over the broadcast limit into a broadcastable set of its top terms by ``cf``, and the rest."""
    byte_budget = broadcast_limit(vocabulary.rows.sparkSession) // _COMMON_PER_BROADCAST
    if (
        vocabulary.fits_broadcast
        or byte_budget <= 0
        or "cf" not in vocabulary.rows.columns
    ):
        return None
    cf_bit_length = F.length(F.bin("cf"))
    bytes_per_term = math.ceil(vocabulary.n_bytes / vocabulary.n_rows)
    min_bit_length, n_common = None, 0
    for bit_length, n_terms in sorted(
        vocabulary.rows.groupBy(cf_bit_length).count().dropna().collect(), reverse=True
    ):
        if (n_common + n_terms) * bytes_per_term > byte_budget:
            break
        min_bit_length = bit_length
        n_common = n_common + n_terms
    if not n_common:
        return None
    is_common = F.coalesce(cf_bit_length >= min_bit_length, F.lit(False))
    n_rare = vocabulary.n_rows - n_common
    return (
        SizedTable(
            vocabulary.rows.where(is_common), n_common, n_common * bytes_per_term
        ),
        SizedTable(vocabulary.rows.where(~is_common), n_rare, vocabulary.n_bytes),
    )


def _find_hot_keys(
    uses: DataFrame, keys: Sequence[str], n_partitions: int
) -> list[tuple[int, int]]:
    """Return (key hash, partitions needed) for each key with more rows than an average shuffle partition."""
    counts = (
        uses.select(F.xxhash64(*keys).alias("key_hash"), "count")
        .rollup("key_hash")
        .agg(F.sum("count").alias("n"))
    )
    top_counts = dict(counts.orderBy(F.desc("n")).limit(n_partitions + 1).collect())
    total = top_counts.pop(None, 0)
    return [
        (key, math.ceil(n * n_partitions / total))
        for key, n in top_counts.items()
        if n * n_partitions > total
    ]
