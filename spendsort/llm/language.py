"""Bayesian language identification from text and page metadata. P(language | page) is proportional to:

    P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from byte trigrams. The reliability of declared languages and each host's language
distribution are estimated from all input rows. Priors are smoothed hierarchically: host towards domain,
domain towards suffix (TLD), and suffix towards the global distribution. Each level excludes the counts of
the child being smoothed to avoid double counting. Text evidence dominates for long texts, while short
texts rely more on the metadata.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import number_array, string_array
from spendsort.llm.block_vectors import extract_non_boilerplate_text
from spendsort.llm.extraction import parse_pages
from spendsort.llm.ragged import (
    LETTER,
    Ragged,
    as_column,
    as_struct,
    character_classes,
    limit_batch_size,
    map_texts,
    matrix_rows,
    reduce_rows,
)
from spendsort.llm.selection import without
from spendsort.operators.lookup import lookup, materialize_and_measure
from spendsort.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_CONFIDENCE = 0.5

_BUCKET_BITS = 16
# Probability mass each language spreads uniformly over all trigrams, to allow for names, code and quotations.
_FOREIGN_SHARE = 0.1
# Each byte appears in three trigrams, so log-likelihoods are divided by three.
_OVERLAP = 3
# Smoothing strength: each level of the host hierarchy adds this many pseudo-pages to the level below it.
_PRIOR_PAGES = 5.0
# Prior probabilities that a declared language is correct and that a ccTLD site uses the country's language.
_DECLARATION_TRUST, _SUFFIX_TRUST = 0.8, 0.7
# Country-code TLDs whose sites are mostly in one language.
_COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "zh": "cn tw",
}
_HOST = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
_SUFFIX = r"\.([a-z][^.]*)$"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-likelihood ratios of hashed trigrams, relative to random text.

    The first language is ``UNDETERMINED``, the random-text baseline, which covers text that fits no other language.
    """

    languages: Sequence[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str = "text",
        language: str = "lang",
        max_languages: int = MAX_LANGUAGES,
    ) -> "LanguageProfiles":
        """Fit profiles from the trigram counts of all labelled documents, pre-aggregating within each partition."""
        selected_df = documents.select(
            F.col(language).cast("string").alias("language"), limit_batch_size(text)
        )
        labelled_df = selected_df.toDF("language", "text").where(
            ~F.col("language").isin("", UNDETERMINED)
        )
        languages = sorted(
            lang
            for (lang,) in labelled_df.select("language")
            .distinct()
            .take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"Column {language} names more than {max_languages} languages."
            )

        def count_trigrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
            for batch in batches:
                lang_ids = iter(
                    pc.index_in(
                        batch["language"], pa.array(languages, pa.string())
                    ).to_pylist()
                )
                for chunk in Ragged.of_texts(batch["text"]).pieces():
                    trigrams = _trigrams(chunk)
                    offsets = (
                        np.fromiter(lang_ids, np.int64, len(chunk)) << _BUCKET_BITS
                    )
                    np.add.at(
                        counts,
                        np.repeat(offsets, trigrams.lengths) + trigrams.values,
                        1,
                    )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        totals = (
            labelled_df.mapInArrow(count_trigrams, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
        counts.put(totals[0].to_numpy(), totals[1].to_numpy())
        ratios = (1 - _FOREIGN_SHARE) * counts / np.maximum(
            counts.mean(axis=1, keepdims=True), 1e-9
        ) + _FOREIGN_SHARE
        return cls([UNDETERMINED, *languages], np.log(ratios).astype(np.float32))

    def evidence(self, text: Column | str) -> Column:
        """Score each full text, returning a struct of ``n_trigrams`` and ``log_likelihoods`` in ``languages`` order."""

        def score_texts(texts: Ragged) -> pa.Array:
            trigrams = _trigrams(texts)
            sums = [
                reduce_rows(np.add, row[trigrams.values], trigrams.offsets, np.float64)
                for row in self.log_ratios
            ]
            log_likelihoods = np.column_stack([np.zeros(len(texts)), *sums]) / _OVERLAP
            return as_struct(
                n_trigrams=trigrams.lengths,
                log_likelihoods=matrix_rows(log_likelihoods).as_lists(),
            )

        return map_texts(
            score_texts,
            text,
            "struct<n_trigrams: long, log_likelihoods: array<double>>",
        )


def identify_languages(
    rows: DataFrame,
    profiles: LanguageProfiles,
    key: str = "doc_id",
    text: Column | str = "text",
    address: Column | str | None = None,
    declared: Column | str | None = None,
) -> DataFrame:
    """Return each row's ``key``, most probable ``language`` and its posterior probability as ``confidence``.

    ``address`` is a URL, hostname or source name, and ``declared`` is a language code. The result also
    includes diagnostic columns: ``text_language`` (predicted from the text alone), ``prior_language``
    (from the address alone), ``declared_language``, ``host`` and ``n_trigrams``.

    Null or empty signals are ignored, so a text without letters is classified from metadata alone.
    Text in no known language is labelled ``und``. Ties resolve to ``und`` first, then alphabetically.
    Duplicate rows are all counted and get identical results. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    languages = string_array(profiles.languages)
    n_languages = len(profiles.languages)
    host = _extract_or_null(
        F.lower(as_column(F.lit(None) if address is None else address).cast("string")),
        _HOST,
    )
    declared_lang = F.nullif(
        as_column(F.lit(None) if declared is None else declared).cast("string"),
        F.lit(""),
    )
    evidence_df = rows.select(
        F.col(key).alias("key"),
        host.alias("host"),
        declared_lang.alias("declared"),
        profiles.evidence(text).alias("evidence"),
    )
    declared_id = F.greatest(
        F.array_position(languages, F.col("declared")) - 1, F.lit(0)
    )
    pages = materialize(
        evidence_df.select("key", "host", "declared", "evidence.*")
    ).withColumns(
        {
            "vote": _scale(
                _softmax(F.col("log_likelihoods")),
                (F.col("n_trigrams") > 0).cast("double"),
            ),
            "claim": F.when(F.isnotnull("declared"), declared_id),
        }
    )
    votes_by_declared = dict(
        pages.groupBy("claim").agg(_elementwise_sum("vote", n_languages)).collect()
    )
    global_prior = sum(map(np.array, votes_by_declared.values()), np.ones(n_languages))
    global_prior = number_array(global_prior / global_prior.sum())

    joined_df = lookup(
        pages,
        materialize_and_measure(_host_priors(pages, global_prior, profiles.languages)),
        ["host"],
    )
    prior = F.coalesce(
        _smooth_votes(F.col("votes"), F.col("vote"), F.col("prior")), global_prior
    )
    metadata_scores = F.zip_with(
        "prior",
        _declared_language_likelihoods(votes_by_declared, n_languages),
        lambda p, likelihood: F.log(p * likelihood),
    )
    scored_df = joined_df.withColumn("prior", prior).withColumn(
        "scores", F.zip_with(metadata_scores, "log_likelihoods", _add)
    )
    return scored_df.select(
        F.col("key").alias(key),
        _best(languages, "scores").alias("language"),
        F.array_max(_softmax(F.col("scores"))).alias("confidence"),
        _best(languages, "log_likelihoods").alias("text_language"),
        _best(languages, "prior").alias("prior_language"),
        F.col("declared").alias("declared_language"),
        "host",
        "n_trigrams",
    )


def identify_page_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Run :func:`identify_languages` on web pages, using their declared language and non-boilerplate text."""
    text = map_texts(
        lambda markup: extract_non_boilerplate_text(parse_pages(markup)), html, "string"
    )
    declared = F.lower(
        F.coalesce(
            *(_extract_or_null(F.col(html), pattern) for pattern in _DECLARATIONS)
        )
    )
    return identify_languages(pages, profiles, key, text, url, declared)


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    wanted: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    key: str = "doc_id",
    **evidence_cols: Column | str,
) -> DataFrame:
    """Keep documents identified as a ``wanted`` language (default: any known one) with at least ``min_confidence``.

    All columns are preserved. ``evidence_cols`` is forwarded to :func:`identify_languages`. Texts without
    letters, including null and empty ones, are dropped. Rows with the same key, including a null key, are
    kept or dropped together. By default, nothing is filtered if the profiles contain no languages.
    """
    if wanted is None and not (wanted := profiles.languages[1:]):
        return documents
    predictions_df = identify_languages(documents, profiles, key, **evidence_cols)
    is_wanted = (
        F.col("language").isin(*wanted)
        & (F.col("confidence") >= min_confidence)
        & (F.col("n_trigrams") > 0)
    )
    return without(documents, predictions_df.where(~is_wanted), key)


def _trigrams(texts: Ragged) -> Ragged:
    """Return the hashed byte trigrams of each text's words, lowercased and padded with a space on each side."""
    lowered = Ragged.of_texts(
        pc.utf8_lower(texts.as_binaries().cast(pa.large_string()))
    )
    letters = np.where(
        character_classes(lowered) == LETTER, lowered.values, np.uint8(ord(" "))
    )
    letters = np.insert(letters, lowered.offsets, ord(" "))
    centers = np.flatnonzero(letters != ord(" "))
    windows = np.ndarray(
        len(letters), "<u4", np.append(letters, np.zeros(3, np.uint8)), strides=(1,)
    )
    buckets = (windows[centers - 1] & 0xFFFFFF) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS
    return Ragged(
        buckets.astype(np.intp),
        np.searchsorted(centers, lowered.offsets + np.arange(len(texts) + 1)),
    )


def _host_priors(
    pages: DataFrame, global_prior: Column, languages: Sequence[str]
) -> DataFrame:
    """Return each ``host`` with its summed page ``votes`` and a ``prior`` estimated from the rest of the table."""
    votes = _elementwise_sum("votes", len(languages))
    host_votes_df = (
        pages.where(F.isnotnull("host"))
        .groupBy("host")
        .agg(_elementwise_sum("vote", len(languages)).alias("votes"))
    )
    domain = F.coalesce(_extract_or_null(F.col("host"), _DOMAIN), "host")
    suffix = _extract_or_null(F.col("host"), _SUFFIX)
    hosts_df = materialize(
        host_votes_df.withColumns({"domain": domain, "suffix": suffix})
    )
    domains_df = hosts_df.groupBy("suffix", "domain").agg(votes.alias("domain_votes"))
    suffixes = materialize_and_measure(
        hosts_df.where(F.isnotnull("suffix"))
        .groupBy("suffix")
        .agg(votes.alias("suffix_votes"))
    )

    country_mask = F.array(
        *(
            F.col("suffix").isin(_COUNTRY_SUFFIXES.get(lang, "").split())
            for lang in languages
        )
    )
    weight = F.when(F.array_contains(country_mask, True), _SUFFIX_TRUST).otherwise(0.0)
    suffix_prior = F.zip_with(
        global_prior,
        country_mask,
        lambda p, flag: (1 - weight) * p + weight * flag.cast("int"),
    )
    domain_prior = F.coalesce(
        _smooth_votes(F.col("suffix_votes"), F.col("domain_votes"), suffix_prior),
        global_prior,
    )
    domains_df = materialize_and_measure(
        lookup(domains_df, suffixes, ["suffix"]).select(
            "domain", "domain_votes", domain_prior.alias("prior")
        )
    )
    host_prior = _smooth_votes(F.col("domain_votes"), F.col("votes"), F.col("prior"))
    return lookup(hosts_df, domains_df, ["domain"]).select(
        "host", "votes", host_prior.alias("prior")
    )


def _declared_language_likelihoods(
    votes_by_declared: dict[int | None, list[float]], n_languages: int
) -> Column:
    """Return P(declared | language) for each language, or all ones if the row has no declared language."""
    prior = (
        _DECLARATION_TRUST * np.eye(n_languages)
        + (1 - _DECLARATION_TRUST) / n_languages
    )
    counts = np.array(
        [
            votes_by_declared.get(declared_id, np.zeros(n_languages))
            for declared_id in range(n_languages)
        ]
    )
    counts += _PRIOR_PAGES * prior
    likelihoods = number_array(
        np.vstack([counts / counts.sum(axis=0), np.ones(n_languages)]).ravel()
    )
    return F.slice(
        likelihoods,
        (F.coalesce("claim", F.lit(n_languages)) * n_languages + 1).cast("int"),
        n_languages,
    )


def _smooth_votes(votes: Column, excluded_votes: Column, prior: Column) -> Column:
    """Return the leave-one-out distribution of ``votes`` minus ``excluded_votes``, smoothed towards ``prior``."""
    remaining_votes = F.zip_with(
        votes, excluded_votes, lambda total, part: F.greatest(total - part, F.lit(0.0))
    )
    return _normalize(
        F.zip_with(remaining_votes, prior, lambda count, p: count + _PRIOR_PAGES * p)
    )


def _softmax(scores: Column) -> Column:
    def exp_shifted(max_score: Column) -> Column:
        return F.transform(scores, lambda score: F.exp(score - max_score))

    return _normalize(F.transform(F.array(F.array_max(scores)), exp_shifted)[0])


def _normalize(weights: Column) -> Column:
    return F.aggregate(
        weights, F.lit(0.0), _add, lambda total: _scale(weights, 1 / total)
    )


def _scale(values: Column, factor: Column) -> Column:
    return F.transform(values, lambda value: value * factor)


def _add(left: Column, right: Column) -> Column:
    return left + right


def _elementwise_sum(array_col: str, length: int) -> Column:
    return F.array(*(F.sum(F.col(array_col)[index]) for index in range(length)))


def _best(languages: Column, scores_col: str) -> Column:
    return F.element_at(
        languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
    )


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
