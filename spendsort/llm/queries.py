"""Jobs that run the corpus operators on the standard tables. Each job takes ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding),
each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsort.llm import quality, toxicity
from spendsort.llm.bpe import BytePairCodec
from spendsort.llm.decontamination import find_contamination
from spendsort.llm.extraction import MainTextExtractor
from spendsort.llm.language import LanguageProfiles, identify_page_languages
from spendsort.llm.merges import tokenizer_file
from spendsort.llm.minhash import MinHash
from spendsort.llm.near_duplicates import find_near_duplicates
from spendsort.llm.neighbours import nearest_neighbours
from spendsort.llm.sharding import assign_shards, stored_size
from spendsort.llm.token_counts import TokenCounter
from spendsort.session import repartition_small_scan
from spendsort.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
N_SHARDS = 8
N_NEIGHBOURS, QUERY_STRIDE = 20, 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the deterministic 20% holdout split, which is excluded from training and reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return all documents and the labels of the training split."""
    return _read_texts(spark, data_dir), read_corpus_table(
        spark, data_dir, "labels"
    ).where(~is_held_out())


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's language and supporting evidence, using language profiles fitted on the documents."""
    profiles = LanguageProfiles.fit(_read_texts(spark, data_dir))
    return identify_page_languages(_read_texts(spark, data_dir, "pages"), profiles)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets the filtering threshold."""
    documents, labels = training_data(spark, data_dir)
    score = quality.QualityClassifier.fit(documents, labels).score("text")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_SCORE).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extractor = MainTextExtractor.fit(read_corpus_table(spark, data_dir, "pages"))
    texts = _read_texts(spark, data_dir, "pages").select(
        "page_id", "url", extractor.main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the matched items and the positions of its longest matches."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
        F.to_json("matches").alias("matches"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_rank_file(tokenizer_file(RANK_FILE))
    encoded = _read_texts(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("tokens")
    )
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over three-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), MinHash.tuned(shingle_words=3, threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the positions of its flagged sentences."""
    documents, labels = training_data(spark, data_dir)
    assessment = toxicity.ToxicityClassifier.fit(documents, labels).assess("text")
    return documents.select("doc_id", assessment.alias("assessment")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "assessment.score",
        (F.col("assessment.score") >= toxicity.MIN_SCORE)
        .cast("int")
        .alias("predicted"),
        F.size("assessment.offending").alias("n_offending"),
        F.to_json("assessment.offending").alias("offending"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token context window."""
    counter = TokenCounter.from_json(tokenizer_file(TOKENIZER_FILE))
    counts = _read_texts(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest that assigns documents, in id order, to eight shards of roughly equal byte size."""
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(entries, N_SHARDS, "size").select(
        *entries.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding itself, of each embedding with an id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )


def _read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, name),
        "page_id" if name == "pages" else "doc_id",
    )
