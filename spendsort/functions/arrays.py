"""Column expressions for arrays of terms and numbers."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TERM_COUNTS_SCHEMA = "array<struct<term: string, tf: long>>"
# Up to this many excluded terms, a linear search per term is faster than sorting both arrays together.
_SMALL_LIST_THRESHOLD = 16


def number_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a constant numeric array from a single literal, regardless of its length."""
    text = F.lit(" ".join(str(value) for value in values))
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0).cast(f"array<{element_type}>")


def string_array(values: Iterable[str]) -> Column:
    """Build a constant string array from a single literal, regardless of its length."""
    return F.parse_json(F.lit(json.dumps(list(values)))).cast("array<string>")


def array_to_columns(
    array_col: str, n_columns: int, prefix: str = "feat_"
) -> list[Column]:
    """Expand the first ``n_columns`` elements into numbered columns, null where the array is null or too short."""
    return [
        F.get(array_col, index).alias(f"{prefix}{index}") for index in range(n_columns)
    ]


def term_bag(terms: Column | str) -> Column:
    """Return term frequencies as ``array<struct<term, tf>>``. Order is not guaranteed."""

    def count_terms(tokens: Column) -> Column:
        unit_counts = F.arrays_zip(
            tokens, F.array_repeat(F.lit(1), F.size(tokens))
        ).cast(TERM_COUNTS_SCHEMA)
        has_duplicates = F.size(F.array_distinct(tokens)) < F.size(tokens)
        return F.when(
            has_duplicates, bind(F.sort_array(tokens), _run_length_encode)
        ).otherwise(unit_counts)

    return bind(F.col(terms) if isinstance(terms, str) else terms, count_terms)


def remove_terms(terms: Column, excluded: Column) -> Column:
    """Remove all occurrences of the ``excluded`` terms (none if null) from ``terms``. Order is not guaranteed."""
    # A linear search per term would be quadratic for long texts. Sorting both arrays together in descending
    # order puts the marker "bolt!" just before the occurrences of "bolt", so one regex pass removes them.
    markers = F.transform(excluded, lambda term: F.concat(term, F.lit("!")))
    merged = F.concat_ws(" ", F.sort_array(F.concat(terms, markers), asc=False))
    filtered = F.regexp_replace(merged, r"(?<![^ ])([^ !]++)!(?: \1(?![^ ]))*+", "")
    return (
        F.when(excluded.isNull(), terms)
        .when(
            F.size(excluded) <= _SMALL_LIST_THRESHOLD,
            F.filter(terms, lambda term: ~F.array_contains(excluded, term)),
        )
        .otherwise(F.array_remove(F.split(filtered, " "), ""))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it in a lambda."""
    return F.transform(F.array(value), func)[0]


def _run_length_encode(ordered: Column) -> Column:
    """Count the terms in a sorted array by taking the difference between consecutive run end positions."""

    def build_term_counts(run_ends: Column) -> Column:
        return F.transform(
            run_ends,
            lambda end, i: F.struct(
                ordered[end - 1], end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
            ),
        )

    positions = F.transform(ordered, lambda _, index: index + 1)
    return bind(
        F.filter(
            positions, lambda end: ~F.get(ordered, end).eqNullSafe(ordered[end - 1])
        ),
        build_term_counts,
    ).cast(TERM_COUNTS_SCHEMA)
