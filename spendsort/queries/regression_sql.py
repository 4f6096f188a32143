"""DuckDB SQL equivalents of :mod:`spendsort.queries.regression`."""

from spendsort.sources.tables import FEATURES

_NAMED_FEATURES = ", ".join(
    f"feats[{index}] AS {name}" for index, name in enumerate(FEATURES, start=1)
)
_FINITE_FEATURES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in FEATURES
)
_SCALED_FEATURES = ", ".join(
    f"({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (), 0) AS {name}"
    for name in FEATURES
)

STAGE_REGRESSION_TABLES = f"""
SELECT vector_id, {_NAMED_FEATURES}, (SELECT count(*) FROM vector_labels) AS n_labels FROM feature_vectors"""

SCALE_FEATURES = f"SELECT row_id, {_SCALED_FEATURES} FROM (SELECT row_id, {_FINITE_FEATURES} FROM feature_rows)"

ZIP_VECTORS_WITH_LABELS = """
SELECT row_no, vector_id, entry_id, len(feats)::INT AS n_feats, label
FROM (SELECT *, row_number() OVER (ORDER BY vector_id) AS row_no FROM feature_vectors)
FULL JOIN (SELECT *, row_number() OVER (ORDER BY entry_id) AS row_no FROM vector_labels) USING (row_no)"""
