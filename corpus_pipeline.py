"""Corpus preprocessing pipeline: quality and language filtering, deduplication, decontamination and BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard tables, and
processes the previous stage's full output. Results are checkpointed as Parquet on shared storage, so
losing an executor only recomputes part of one stage. All stages but the last preserve the schema of ``docs``.

No stage truncates text, and empty input produces empty output. Extra columns may have any name;
they are passed through until the last stage drops them.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.llm.bpe import BytePairCodec
from spendsort.llm.decontamination import decontaminate
from spendsort.llm.language import LanguageProfiles, filter_by_language
from spendsort.llm.merges import tokenizer_file
from spendsort.llm.near_duplicates import drop_near_duplicates
from spendsort.llm.quality import QualityClassifier
from spendsort.llm.queries import RANK_FILE, read_corpus_table, training_data
from spendsort.session import build_session, shared_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier and filter with it. Null text is scored as empty; without labels, all rows are kept."""
    return QualityClassifier.fit(*training_data(spark, sf_dir)).keep_good(docs)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents confidently identified as a ``wanted`` language, based on their text and source.

    ``wanted`` defaults to all languages in the corpus. Texts without letters are dropped.
    A document's ``lang`` value is not trusted and may be null.
    """
    profiles = LanguageProfiles.fit(read_corpus_table(spark, sf_dir, "documents"))
    return filter_by_language(docs, profiles, wanted, address="source")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster. Empty texts are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (empty for null or empty text) and flag whether it round-trips."""
    codec = BytePairCodec.from_rank_file(tokenizer_file(RANK_FILE))
    return docs.select(
        "doc_id", "text", codec.round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        F.col("tokens.ids").alias("token_ids"),
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        (F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("tokens", encode_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokens of the remaining documents.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new directory on shared storage.
    If ``languages`` is set, only those languages are kept.
    """
    output_dir = (
        output_dir or f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"wanted": languages} if stage is keep_known_languages else {}
        result_df = stage(spark, docs, sf_dir, **options)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder on shared storage for the stages' results",
    )
    parser.add_argument(
        "--languages",
        nargs="+",
        help="codes such as en (default: all that the documents have)",
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output, args.languages)


if __name__ == "__main__":
    main()
