"""Sparse and dense document-term matrix queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.operators.matrix import to_long_format, build_count_matrix
from spendsort.operators.ordering import number_rows, with_running_total
from spendsort.operators.vocabulary import fit_vocabulary
from spendsort.plans.exports import export_scoring_matrix, export_training_matrix
from spendsort.plans.preparation import (
    VOCABULARY,
    Features,
    TrainingMatrix,
    prepare_scoring,
    store_vocabulary,
)
from spendsort.queries.inputs import build_training_matrix
from spendsort.sources.delimited import read_csv
from spendsort.sources.matrix_files import column_totals
from spendsort.sources.tables import read_profile, read_spread, read_table
from spendsort.sources.workspace import Run

EXPORTED_TERMS = 100


def prepare_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training matrix and vocabulary, and return the matrix in long format with each item's category."""
    return _training_cells(
        build_training_matrix(Run.scratch(spark), data_dir, "whitespace")
    )


def prepare_training_matrix_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training matrix of stems that occur in at least two items, and return it in long format."""
    return _training_cells(
        build_training_matrix(Run.scratch(spark), data_dir, "stemmed")
    )


def prepare_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the scoring matrix using the training vocabulary, batched by run, and return it in long format."""
    matrix, features = _build_scoring_matrix(Run.scratch(spark), data_dir, "whitespace")
    return to_long_format(matrix, features.vocabulary).select(
        "line_id", "term", "term_id", "tf", "run_id", "transaction_id"
    )


def prepare_scoring_matrix_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the scoring matrix of in-vocabulary stems found in at least two lines of a run; return it in long format."""
    matrix, features = _build_scoring_matrix(Run.scratch(spark), data_dir, "stemmed")
    return to_long_format(matrix, features.vocabulary).select(
        "line_id", "term", "term_id", "tf", "run_id"
    )


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction line independently as a sparse count vector over the training vocabulary."""
    profile = read_profile(spark, data_dir)
    vocabulary = fit_vocabulary(
        profile.documents(read_spread(spark, data_dir, "labelled_items"))
    )
    lines = read_spread(spark, data_dir, "scoring_items").select(
        "line_id", "transaction_id", "item_description"
    )
    return build_count_matrix(profile.documents(lines), vocabulary).select(
        "line_id",
        "transaction_id",
        F.lit(vocabulary.n_rows).cast("long").alias("n_features"),
        "term_ids",
        "term_counts",
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction line's global row number and its row number within its run."""
    lines = read_table(spark, data_dir, "scoring_items").select(
        "line_id", "run_id", "transaction_id"
    )
    return with_running_total(
        number_rows(lines, ["line_id"]), ["run_id"], F.lit(1), "run_row_no"
    )


def wide_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full training matrix as dense CSV, and compute column totals from the exported files."""
    run = Run.scratch(spark)
    matrix = build_training_matrix(run, data_dir, "whitespace")
    return column_totals(
        spark, *export_training_matrix(run, matrix, codec="zstd").paths()
    )


def wide_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full scoring matrix as dense CSV, and compute column totals from the exported files."""
    run = Run.scratch(spark)
    matrix, features = _build_scoring_matrix(run, data_dir, "whitespace")
    return column_totals(
        spark, *export_scoring_matrix(run, matrix, features, codec="zstd").paths()
    )


def export_top_terms_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a dense CSV matrix of the 100 most frequent terms in item order, and read its records back."""
    run = Run.scratch(spark)
    matrix = build_training_matrix(run, data_dir, "whitespace", EXPORTED_TERMS)
    export = export_training_matrix(
        run, matrix, "top_terms_matrix", with_key=True, compress=False
    )
    count_columns = [
        f"count_{index}" for index in range(matrix.features.vocabulary.n_rows)
    ]
    schema = ", ".join(
        [
            "item_id long",
            *(f"{name} string" for name in count_columns),
            "category_l4 string",
        ]
    )
    cells = F.expr(f"concat_ws(',', array({', '.join(count_columns)}))").alias("cells")
    return read_csv(spark, export.paths(), schema).select(
        "item_id", cells, "category_l4"
    )


def _build_scoring_matrix(
    run: Run, data_dir: str, profile: str
) -> tuple[DataFrame, Features]:
    spark = run.workspace.spark
    store_vocabulary(
        run,
        read_spread(spark, data_dir, "labelled_items"),
        read_profile(spark, data_dir, profile),
    )
    features = Features.load(run.workspace.datasets.version(VOCABULARY))
    return (
        prepare_scoring(
            run, read_spread(spark, data_dir, "scoring_items"), features
        ).read("matrix"),
        features,
    )


def _training_cells(matrix: TrainingMatrix) -> DataFrame:
    vocabulary = matrix.features.vocabulary
    n_features = F.lit(vocabulary.n_rows).cast("long").alias("n_features")
    return to_long_format(matrix.rows, vocabulary).select(
        "item_id", "term", "term_id", "tf", "category_l4", n_features
    )
