"""Row selection helpers: bounded training samples and anti-join filtering of documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsort.operators.lookup import materialize_and_measure

_HASH_RANGE = 1 << 53


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, so the result is independent of partitioning.

    A hash threshold first filters the input to about twice ``max_rows``, which bounds the sort in each task.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 64) / max(df.count(), 1))
    return (
        df.where(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return the ``text`` and 0/1 ``label`` of up to ``max_examples`` labelled documents, joined on ``doc_id``.

    Rows with a null label or id are dropped. The sampled labels are broadcast to avoid shuffling the text.
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sampled_labels = F.broadcast(bounded_sample(valid_labels, "doc_id", max_examples))
    return (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "label")
    )


def without(
    documents: DataFrame, rejected: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop documents whose ``key`` is in ``rejected`` using a null-safe anti join, preserving all columns."""
    rejected_keys = materialize_and_measure(
        rejected.select(F.col(key).alias("rejected"))
    ).for_join
    return documents.join(
        rejected_keys, documents[key].eqNullSafe(rejected_keys["rejected"]), "left_anti"
    )
