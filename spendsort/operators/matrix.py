"""Document-term matrices.

A *matrix* is sparse: one row per document, with its ``term_ids`` in ascending order and their
``term_counts``. The other formats are derived from it.
"""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import TERM_COUNTS_SCHEMA, string_array, term_bag
from spendsort.operators.documents import passthrough_columns, filter_non_empty
from spendsort.operators.lookup import SizedTable, lookup_terms


def build_count_matrix(
    documents: DataFrame, vocabulary: SizedTable, keep_empty: bool = True
) -> DataFrame:
    """Build a count matrix over an indexed vocabulary, dropping out-of-vocabulary terms.

    A document with only out-of-vocabulary terms is kept, with empty arrays. One with no terms at all is
    kept only if ``keep_empty`` is set. Nothing is shuffled unless the vocabulary is too large to broadcast.
    """
    documents = documents if keep_empty else filter_non_empty(documents)
    if vocabulary.n_rows and vocabulary.fits_broadcast:
        return count_listed_terms(documents, collect_ordered_terms(vocabulary))
    return align_bags(
        documents.select(
            *passthrough_columns(documents), term_bag("terms").alias("bag")
        ),
        vocabulary,
    )


def count_listed_terms(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Vectorize each document against a non-empty list of terms, using the list indices as term ids."""
    passthrough_cols = passthrough_columns(documents)
    vectors = with_count_vectors(documents, terms, "terms", "_vector")
    unwrapped = vectors.select(
        *passthrough_cols, F.unwrap_udt("_vector").alias("_vector")
    )
    counts = F.col("_vector.values").cast("array<long>")
    return unwrapped.select(
        *passthrough_cols,
        F.col("_vector.indices").alias("term_ids"),
        counts.alias("term_counts"),
    )


def align_bags(df: DataFrame, vocabulary: SizedTable) -> DataFrame:
    """Build a matrix from keyed rows with a ``bag`` of distinct ``term`` and ``tf``, by exact vocabulary match."""
    passthrough_cols = [name for name in df.columns if name != "bag"]
    doc_terms = df.select(*passthrough_cols, F.inline_outer("bag"))
    return cells_to_matrix(
        lookup_terms(doc_terms, vocabulary, ["term"], "term_id"), passthrough_cols
    )


def cells_to_matrix(cells_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Aggregate (``term_id``, ``tf``) cells into one matrix row per group. A null ``term_id`` adds no entry."""
    entries = F.sort_array(
        F.collect_list(F.when(F.col("term_id").isNotNull(), F.struct("term_id", "tf")))
    )
    return cells_df.groupBy(*group_by).agg(
        entries["term_id"].alias("term_ids"), entries["tf"].alias("term_counts")
    )


def collect_ordered_terms(vocabulary: SizedTable) -> list[str]:
    """Collect the terms to the driver, ordered by id. The caller must check the vocabulary's size first."""
    return (
        vocabulary.rows.select("term_id", "term")
        .toArrow()
        .sort_by("term_id")["term"]
        .to_pylist()
    )


def with_count_vectors(
    df: DataFrame, terms: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a sparse Spark ML vector with the count of each of ``terms`` in the ``input_col`` array."""
    # CountVectorizerModel.from_vocabulary does the same, but makes one JVM call per term.
    jvm = df.sparkSession._jvm
    java_terms = jvm.java.util.regex.Pattern.compile("\0").split(
        "\0".join(t.replace("\0", " ") for t in terms), -1
    )
    vectorizer = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
    return vectorizer.setInputCol(input_col).setOutputCol(output_col).transform(df)


def cells(matrix: DataFrame) -> DataFrame:
    """Explode a matrix to one row per (``term_id``, ``tf``) cell. An empty document yields one row with nulls.

    ``opens_document`` is true on exactly one row per document.
    """
    exploded = matrix.select(
        "*",
        F.posexplode_outer(F.arrays_zip("term_ids", "term_counts")).alias(
            "_place", "_cell"
        ),
    )
    return exploded.select(
        *passthrough_columns(matrix),
        F.col("_cell.term_ids").alias("term_id"),
        F.col("_cell.term_counts").alias("tf"),
        (F.coalesce("_place", F.lit(0)) == 0).alias("opens_document"),
    )


def to_long_format(matrix: DataFrame, vocabulary: SizedTable) -> DataFrame:
    """Return one row per cell, with its ``term``. An empty document yields one row with term ``''`` and ``tf`` 0."""
    with_terms = lookup_terms(
        cells(matrix).drop("opens_document"), vocabulary, ["term_id"], "term"
    )
    return with_terms.fillna({"term": "", "tf": 0})


def to_wide_format(
    matrix: DataFrame,
    terms: Sequence[str],
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one zero-filled column per term of a small vocabulary, between the ``first`` and ``last`` columns."""
    if collisions := set(terms) & {name.lower() for name in (*first, *last)}:
        raise ValueError(
            f"Rename the columns {sorted(collisions)}: they are also terms. No term holds an underscore."
        )
    with_counts = matrix.withColumn(
        "_counts", F.map_from_arrays("term_ids", "term_counts")
    )
    count_exprs = (
        f"coalesce(_counts[{term_id}], 0) AS `{term}`"
        for term_id, term in enumerate(terms)
    )
    return with_counts.selectExpr(
        *(f"`{name}`" for name in first), *count_exprs, *(f"`{name}`" for name in last)
    )


def format_dense_counts(width: int) -> Column:
    """Format a sparse row as a dense string of ``width`` counts, each followed by a comma.

    Runs of zeros are written in one step, so the query plan doesn't grow with the number of columns.
    """

    def format_zeros(previous_id: Column, next_id: Column | int) -> Column:
        return F.repeat(F.lit("0,"), next_id - F.coalesce(previous_id, F.lit(-1)) - 1)

    def format_entry(term_id: Column, index: Column) -> Column:
        count = F.get("term_counts", index).cast("string")
        return F.concat(
            format_zeros(F.get("term_ids", index - 1), term_id), count, F.lit(",")
        )

    return F.concat_ws(
        "",
        F.transform("term_ids", format_entry),
        format_zeros(F.array_max("term_ids"), width),
    )


def wide_to_bags(wide_df: DataFrame, last: str = "label") -> DataFrame:
    """Pack a wide table's term columns into a ``bag`` and rename its last column, a label or id, to ``last``."""
    *terms, _ = wide_df.columns
    renamed = wide_df.toDF(*(f"_{index}" for index in range(len(terms))), last)
    entries = F.arrays_zip(string_array(terms), F.array(*renamed.columns[:-1])).cast(
        TERM_COUNTS_SCHEMA
    )
    return renamed.select(
        last, F.filter(entries, lambda entry: entry["tf"] > 0).alias("bag")
    )


def totals_by_label(wide_df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``total`` for each label (the last column) and ``term`` column of a wide matrix."""
    *terms, label_col = wide_df.columns
    sums = F.create_map(
        *(expr for term in terms for expr in (F.lit(term), F.sum(F.col(f"`{term}`"))))
    )
    totals = wide_df.groupBy(F.col(f"`{label_col}`").alias("_label")).agg(
        F.count("*").alias("n_rows"), sums.cast("map<string, long>").alias("_totals")
    )
    return totals.select(
        F.col("_label").alias("label"),
        "n_rows",
        F.explode("_totals").alias("term", "total"),
    )
