"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from spendsort.llm.ragged import Ragged
from spendsort.operators.lookup import create_small_table

# Column names that the operators use internally, plus some that require quoting.
CLASHING_NAMES = (
    "id key node component pivot score label found document row range size rejected repeated host digest kept "
    "n_words contaminated language token_ids a.b"
).split()


def prose(n_words, seed=0, syllables="ba de ki lo mu ra so ti ven wor"):
    """Generate deterministic text of synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "?!... 123",
    "It's  naïve,  ISN'T it?\r\n\r\n日本語のテキスト。 😀\x00",
    "same text",
    "same text",
    "x" * 30_000,
    "ha " * 5_000,
    prose(40_000, seed=99),
]


def make_ragged(texts):
    return Ragged.of_texts(pa.array(texts, pa.string()))


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return create_small_table(
        spark, zip(ids, texts, strict=True), "doc_id long, text string"
    )


def with_clashing_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def evaluate_on_texts(spark, column, texts):
    """Evaluate a column expression over ``text`` and return one value per text, in input order."""
    result_df = with_clashing_columns(documents(spark, texts)).select(
        "doc_id", column.alias("value")
    )
    return [value for _, value in sorted(result_df.collect())]
