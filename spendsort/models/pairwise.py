"""One-vs-one linear support vector machines, with class probabilities from pairwise coupling.

Each pair's margin is calibrated to a probability by a sigmoid fitted on cross-validated margins (Platt,
"Probabilistic outputs for support vector machines", 1999). The class probabilities are those that agree best
with all pairs (Wu, Lin and Weng, "Probability estimates for multi-class classification by pairwise coupling", 2004).

Pairs are trained independently: small ones within a single task, large ones in distributed passes over their partitions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.functions.arrays import number_array, string_array
from spendsort.models.base import (
    MAX_TASK_EXAMPLES,
    Classifier,
    TrainingSet,
    collect_classes,
)
from spendsort.models.blocks import Block, as_lists
from spendsort.models.hinge import BEST, HingeOptimizer
from spendsort.models.scores import linear_scores
from spendsort.models.svm import MAX_PASSES, TOLERANCE, BinarySvmProblem, solve
from spendsort.models.term_vectors import (
    NOTHING_LEFT_OUT,
    TaskLocalVectors,
    term_vectors,
)
from spendsort.operators.lookup import SizedTable, create_small_table
from spendsort.session import MAX_CONCURRENT_JOBS, map_concurrently, materialize

# Maximum size (examples plus non-zero counts) of a pair that is trained in a single task.
TASK_CELLS = 250_000
# Limited because every term and every row stores one value per pair.
MAX_PAIRS = 20_000
N_FOLDS = 5

# The intercept is stored as the weight of a dummy term that occurs once in every example.
_INTERCEPT = -1
_MACHINES = "pair int, term_id int, weights array<double>"
_MARGINS = "pair int, label int, margin double"
_MAX_NEWTON_STEPS = 100
_SMALLEST_STEP = 1e-6
_RIDGE = 1e-9
_COUPLED_AT_ONCE = 1 << 21

ClassPairs = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class PairwiseSvm(Classifier):
    """One-vs-one SVM. Pairs are ordered by first class, then second, and a positive margin predicts the first.

    The vocabulary table holds each term's ``weights``, one per pair. A pair's probability is
    ``1 / (1 + exp(slope * margin + offset))``.
    """

    algorithm = "PSVM"

    intercepts: Sequence[float]
    slopes: Sequence[float]
    offsets: Sequence[float]

    @classmethod
    def fit(
        cls,
        examples: TrainingSet,
        cost: float = 1.0,
        tolerance: float = TOLERANCE,
        task_cells: int = TASK_CELLS,
    ) -> "PairwiseSvm":
        """Minimize each pair's ``|w|^2 / 2 + cost * hinge loss`` over all its examples, to within ``tolerance``.

        Five additional models per pair each hold out one fold to produce out-of-fold margins.
        """
        if math.comb(len(examples.classes), 2) > MAX_PAIRS:
            raise ValueError(
                f"{len(examples.classes)} classes make too many pairs; train each against the rest."
            )
        pairs = list(combinations(range(len(examples.classes)), 2))
        rows = materialize(
            examples.rows.select(
                F.struct(*examples.key).alias("key"),
                examples.class_index().alias("class_no"),
                assign_fold(examples.key).alias("reserved"),
                F.col("term_ids").alias("features"),
                F.col("term_counts").alias("counts"),
            )
        )
        cells_per_class = dict(
            collect_classes(rows.groupBy("class_no").agg(F.sum(F.size("features") + 1)))
        )
        pair_sizes = [
            cells_per_class[first] + cells_per_class[second] for first, second in pairs
        ]
        models = _fit_machines(
            rows, pairs, pair_sizes, examples, _PairSolver(cost, tolerance), task_cells
        )

        intercepts = (
            models.where(F.col("term_id") == _INTERCEPT)
            .select("pair", F.col("weights")[0])
            .collect()
        )
        slopes, offsets = fit_sigmoids(
            _out_of_fold_margins(rows, models, pairs, cells_per_class), len(pairs)
        )
        vocabulary = _with_pair_weights(examples.vocabulary, models, len(pairs))
        return cls(
            examples.class_sizes,
            vocabulary,
            [value for _, value in sorted(intercepts)],
            slopes,
            offsets,
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but also return ``decisions`` (the margins), ``pair_probabilities`` and ``probabilities``."""
        slopes = np.array(self.slopes)
        offsets = np.array(self.offsets)
        n_classes = len(self.classes)

        def compute_probabilities(decisions: pa.Array) -> pa.Array:
            margins = (
                decisions.flatten().to_numpy().reshape(len(decisions), len(slopes))
            )
            pair_probs = np.exp(-np.logaddexp(0, slopes * margins + offsets))
            batches = np.array_split(
                pair_probs, len(pair_probs) * n_classes**2 // _COUPLED_AT_ONCE + 1
            )
            class_probs = np.vstack(
                [couple_probabilities(batch, n_classes) for batch in batches]
            )
            return pa.StructArray.from_arrays(
                [as_lists(pair_probs), as_lists(class_probs)], ["pairs", "classes"]
            )

        # Spark can't pass an expression containing the weights to a Python UDF, so evaluate the margins first.
        evaluated_margins = F.explode_outer(F.array("scores"))
        scored = linear_scores(rows, self.vocabulary, self.intercepts).withColumn(
            "decisions", evaluated_margins
        )
        probabilities = F.arrow_udf(
            compute_probabilities,
            "struct<pairs: array<double>, classes: array<double>>",
        )("decisions")
        max_prob = F.array_max("_both.classes")
        output_columns = {
            "pair_probabilities": F.col("_both.pairs"),
            "probabilities": F.col("_both.classes"),
            "predicted": F.element_at(
                string_array(self.classes),
                F.array_position("_both.classes", max_prob).cast("int"),
            ),
            "probability": max_prob,
        }
        return (
            scored.withColumn("_both", probabilities)
            .withColumns(output_columns)
            .drop("_both", "scores")
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.explain(rows).drop(
            "decisions", "pair_probabilities", "probabilities"
        )


def assign_fold(key: Sequence[str]) -> Column:
    """Assign each example a 1-based cross-validation fold by hashing its key."""
    return (F.pmod(F.xxhash64(F.lit(N_FOLDS), *key), F.lit(N_FOLDS)) + 1).cast("int")


def couple_probabilities(pair_probs: np.ndarray, n_classes: int) -> np.ndarray:
    """For each row of pair probabilities ``r``, return the ``p`` that minimize the sum of ``(r_ji p_i - r_ij p_j)^2``."""
    first_classes, second_classes = np.triu_indices(n_classes, 1)
    prob_matrix = np.zeros((len(pair_probs), n_classes, n_classes))
    (
        prob_matrix[:, first_classes, second_classes],
        prob_matrix[:, second_classes, first_classes],
    ) = (pair_probs, 1 - pair_probs)
    # The sum is a quadratic form in p. Adding (sum of p)^2 makes it positive definite without moving the constrained minimum.
    quadratic_form = 1 - prob_matrix * prob_matrix.swapaxes(1, 2)
    quadratic_form[:, np.arange(n_classes), np.arange(n_classes)] += (
        prob_matrix**2
    ).sum(axis=1)
    unnormalized = np.maximum(np.linalg.solve(quadratic_form, np.ones(n_classes)), 0)
    return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def fit_sigmoids(margins: DataFrame, n_pairs: int) -> tuple[list[float], list[float]]:
    """Fit each ``pair``'s Platt scaling slope and offset from ``margin`` and ``label`` (0 for the first class).

    Each Newton iteration is a single aggregation over all pairs. A step that increases the loss is halved.
    """
    margins = materialize(margins)
    label_counts = np.zeros((n_pairs, 2))
    for pair, label, count in margins.groupBy("pair", "label").count().collect():
        label_counts[pair, label] = count
    # Smooth the targets away from 1 and 0, so that a small separable sample can't make a slope infinite.
    targets = np.column_stack([label_counts[:, 0] + 1, np.ones(n_pairs)]) / (
        label_counts + 2
    )
    params = np.column_stack(
        [np.zeros(n_pairs), np.log((label_counts[:, 1] + 1) / (label_counts[:, 0] + 1))]
    )
    steps = np.zeros_like(params)
    losses = np.full(n_pairs, np.inf)

    def get_pair_value(values: np.ndarray, index: Column | int) -> Column:
        return number_array(values.ravel().tolist())[2 * F.col("pair") + index]

    for _ in range(_MAX_NEWTON_STEPS):
        trial, margin = params + steps, F.col("margin")
        z = get_pair_value(trial, 0) * margin + get_pair_value(trial, 1)
        scored = margins.withColumns(
            {"z": z, "target": get_pair_value(targets, F.col("label"))}
        )
        stats_df = (
            scored.withColumn("p", F.expr("0.5D - 0.5D * tanh(z / 2)"))
            .groupBy("pair")
            .agg(
                F.expr("sum((target - 1) * z + greatest(z, 0) + log1p(exp(-abs(z))))"),
                *(
                    F.expr(f"sum((target - p) * {factor})")
                    for factor in ("margin", "1")
                ),
                *(
                    F.expr(f"sum(p * (1 - p) * {factor})")
                    for factor in ("margin * margin", "margin", "1")
                ),
            )
        )
        stats = np.array(sorted(stats_df.collect())).reshape(n_pairs, 7)
        is_better = stats[:, 1] <= losses * (1 + 1e-12)
        newton_steps = -np.linalg.solve(
            stats[:, [[4, 5], [5, 6]]] + _RIDGE * np.eye(2), stats[:, 2:4, None]
        )[..., 0]
        params[is_better], losses[is_better] = trial[is_better], stats[is_better, 1]
        steps = np.where(is_better[:, None], newton_steps, steps / 2)
        if np.abs(steps).max(initial=0) < _SMALLEST_STEP:
            break
    return params[:, 0].tolist(), params[:, 1].tolist()


@dataclass(frozen=True)
class _PairSolver:
    """Fits one pair's SVMs. Each term's ``weights`` start with the full-data model's, followed by one per fold."""

    cost: float
    tolerance: float

    def in_task(self, table: pa.Table) -> pa.Table:
        block = Block.of(pa.concat_batches(table.sort_by("key").to_batches()))
        vectors = TaskLocalVectors(
            block._replace(features=np.arange(len(block.features))),
            N_FOLDS + 1,
            len(block.features),
        )
        fold_counts = np.bincount(
            2 * block.reserved + block.labels, minlength=2 * N_FOLDS + 2
        ).reshape(-1, 2)
        intercepts = self._solve(vectors, fold_counts)
        term_ids = np.append(block.features, _INTERCEPT).astype(np.int32)
        weights = as_lists(np.vstack([vectors.matrix, intercepts]))
        return pa.table(
            {
                "pair": pa.repeat(table["pair"][0], len(term_ids)),
                "term_id": term_ids,
                "weights": weights,
            }
        )

    def in_passes(
        self, pair: int, rows: DataFrame, vocabulary: SizedTable
    ) -> DataFrame:
        fold_counts = np.zeros((N_FOLDS + 1, 2), np.int64)
        for fold, label, count in rows.groupBy("reserved", "label").count().collect():
            fold_counts[fold, label] = count
        with term_vectors(
            rows, N_FOLDS + 1, vocabulary, MAX_CONCURRENT_JOBS
        ) as vectors:
            intercepts = create_small_table(
                rows.sparkSession,
                [(pair, _INTERCEPT, self._solve(vectors, fold_counts))],
                _MACHINES,
            )
            return materialize(
                intercepts.union(
                    vectors.by_term().select(F.lit(pair), "term_id", "weights")
                )
            )

    def _solve(self, vectors: TaskLocalVectors, fold_counts: np.ndarray) -> list[float]:
        """Train the SVMs and return their intercepts. ``fold_counts`` holds the example counts by fold and label."""
        optimizers = [
            HingeOptimizer(*(fold_counts.sum(axis=0) - held_out), self.tolerance)
            for held_out in fold_counts
        ]
        problems = [
            BinarySvmProblem(optimizer, 0, fold or NOTHING_LEFT_OUT)
            for fold, optimizer in enumerate(optimizers)
        ]
        solve(vectors, problems, self.cost, MAX_PASSES)
        return [optimizer.intercept[BEST].item() for optimizer in optimizers]


def _explode_class_pairs(rows: DataFrame, n_classes: int) -> DataFrame:
    """Emit each example once per ``pair`` that contains its class, with ``label`` 0 if it is the pair's first class."""
    other_classes = F.array_remove(
        F.sequence(F.lit(0), F.lit(n_classes - 1)), F.col("class_no")
    )
    exploded = rows.withColumn("rival", F.explode(other_classes))
    first = F.least("class_no", "rival")
    second = F.greatest("class_no", "rival")
    pair = F.shiftright(first * (2 * n_classes - first - 1), 1) + second - first - 1
    return exploded.withColumns(
        {"pair": pair, "label": (F.col("class_no") > F.col("rival")).cast("int")}
    )


def _fit_machines(
    rows: DataFrame,
    pairs: ClassPairs,
    pair_sizes: Sequence[int],
    examples: TrainingSet,
    solver: _PairSolver,
    task_cells: int,
) -> DataFrame:
    spark = rows.sparkSession
    class_sizes = list(examples.class_sizes.values())
    paired = _explode_class_pairs(rows, len(class_sizes))

    def fit_large_pair(pair: int) -> DataFrame:
        pair_rows = paired.where(
            F.col("class_no").isin(*pairs[pair]) & (F.col("pair") == pair)
        )
        target_parallelism = min(
            spark.sparkContext.defaultParallelism, pair_sizes[pair] // TASK_CELLS + 1
        )
        n_partitions = max(
            target_parallelism,
            sum(class_sizes[label] for label in pairs[pair]) // MAX_TASK_EXAMPLES + 1,
        )
        return solver.in_passes(
            pair, pair_rows.repartition(n_partitions, "key"), examples.vocabulary
        )

    small_pair_rows = paired.where(
        number_array(pair_sizes, "long")[F.col("pair")] <= task_cells
    )
    n_tasks = min(len(pairs) + 1, 4 * spark.sparkContext.defaultParallelism)
    grouped = (
        small_pair_rows.withColumn("key", F.xxhash64("key"))
        .repartitionById(n_tasks, "pair")
        .groupBy("pair")
    )
    small_pair_models = grouped.applyInArrow(
        lambda table: solver.in_task(table), _MACHINES
    )
    large_pair_models = map_concurrently(
        spark,
        fit_large_pair,
        (pair for pair, size in enumerate(pair_sizes) if size > task_cells),
    )
    return materialize(reduce(DataFrame.union, large_pair_models, small_pair_models))


def _out_of_fold_margins(
    rows: DataFrame,
    models: DataFrame,
    pairs: ClassPairs,
    cells_per_class: Mapping[int, int],
) -> DataFrame:
    """Compute each example's ``margin`` in each of its pairs, using the model that held out its fold.

    The examples of each class and fold are sharded, and each shard is cogrouped with only the weights of its terms.
    This avoids collecting the models in one place and duplicating each example for every pair.
    """
    n_shards = number_array(
        [
            cells_per_class[label] // (N_FOLDS * TASK_CELLS) + 1
            for label in sorted(cells_per_class)
        ],
        "long",
    )
    group_keys = ["class_no", "reserved", "share"]
    sharded = rows.withColumn(
        "share", F.pmod(F.hash("key"), n_shards[F.col("class_no")])
    )
    shard_terms = sharded.select(
        *group_keys, F.explode(F.array_append("features", _INTERCEPT)).alias("term_id")
    ).distinct()
    pair_classes = F.slice(
        number_array([label for pair in pairs for label in pair], "int"),
        2 * F.col("pair") + 1,
        2,
    )
    models_by_class = models.select(
        "*", F.posexplode(pair_classes).alias("label", "class_no")
    )
    joined = models_by_class.join(
        shard_terms.toDF(*shard_terms.columns).hint("shuffle_hash"),
        ["class_no", "term_id"],
    )
    weights = joined.select(
        *group_keys,
        "pair",
        "label",
        "term_id",
        F.col("weights")[F.col("reserved")].alias("weight"),
    )
    schema = pa.schema(
        {"pair": pa.int32(), "label": pa.int32(), "margin": pa.float64()}
    )

    def compute_margins(examples: pa.Table, shard_weights: pa.Table) -> pa.Table:
        block = Block.of(pa.concat_batches(examples.to_batches()))
        results = [schema.empty_table()]
        shard_weights = shard_weights.sort_by(
            [("pair", "ascending"), ("term_id", "ascending")]
        )
        for _, start, length in zip(
            *np.unique(shard_weights["pair"], return_index=True, return_counts=True),
            strict=True,
        ):
            term_ids, values = (
                shard_weights[name].slice(start, length).to_numpy()
                for name in ("term_id", "weight")
            )
            feature_weights = np.zeros(len(block.features))
            feature_weights[block.features.searchsorted(term_ids[1:])] = values[1:]
            margins = (
                np.bincount(
                    block.rows,
                    feature_weights[block.columns] * block.counts,
                    len(examples),
                )
                + values[0]
            )
            key_columns = (
                pa.repeat(shard_weights[name][start], len(margins))
                for name in ("pair", "label")
            )
            results.append(pa.table([*key_columns, margins], schema=schema))
        return pa.concat_tables(results)

    examples = sharded.select(
        *group_keys, F.col("class_no").alias("label"), "features", "counts"
    ).groupBy(*group_keys)
    return examples.cogroup(weights.groupBy(*group_keys)).applyInArrow(
        compute_margins, _MARGINS
    )


def _with_pair_weights(
    vocabulary: SizedTable, models: DataFrame, n_pairs: int
) -> SizedTable:
    """Add a dense ``weights`` array to each term, zero-filled for the pairs whose examples don't contain it."""

    def make_padding(previous_pair: Column, pair: Column | int) -> Column:
        return F.array_repeat(
            F.lit(0.0), pair - F.coalesce(previous_pair, F.lit(-1)) - 1
        )

    def pad_entry(entry: Column, index: Column) -> Column:
        return F.array_append(
            make_padding(F.get("entries", index - 1)["pair"], entry["pair"]),
            entry["weight"],
        )

    entries = F.sort_array(
        F.collect_list(F.struct("pair", F.col("weights")[0].alias("weight")))
    ).alias("entries")
    padded = F.coalesce(F.flatten(F.transform("entries", pad_entry)), F.array())
    weights = F.concat(
        padded, make_padding(F.array_max("entries.pair"), n_pairs)
    ).alias("weights")
    terms = vocabulary.rows.join(
        models.groupBy("term_id").agg(entries), "term_id", "left"
    )
    n_bytes = vocabulary.n_bytes + 8 * n_pairs * vocabulary.n_rows
    return SizedTable(
        materialize(terms.select(*vocabulary.rows.columns, weights)),
        vocabulary.n_rows,
        n_bytes,
    )
