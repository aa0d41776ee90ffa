"""Evaluate any number of classifiers on labelled data in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    stack,
    when,
)

from postsieve.functions.labels import CLASSES, class_counts
from postsieve.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_total,
    confusion_counts,
    classification_metrics,
    format_percent,
    safe_divide,
    sum_counts,
)
from postsieve.operators.features import Features
from postsieve.operators.linear import LinearModel, with_scores
from postsieve.sources.local import create_local_df

# Display names for confusion matrix cells in reports.
CONFUSION_DISPLAY_NAMES = {
    "tn": "True Neg",
    "fp": "False Pos",
    "fn": "False Neg",
    "tp": "True Pos",
}
AUC_QUANTILES = 2_000


def score_per_model(
    df: DataFrame, features: Features, models: Sequence[LinearModel]
) -> DataFrame:
    """Return one row per input row and ``model`` (an index into ``models``), with its ``score``."""
    scored = with_scores(df, features, models)
    # posexplode_outer avoids the inferred non-empty filter, which would compute the scores twice.
    return scored.select("*", posexplode_outer("scores").alias("model", "score")).drop(
        "scores"
    )


def join_model_metadata(
    results: DataFrame, models: Sequence[LinearModel], how: str = "inner"
) -> DataFrame:
    """Replace the ``model`` index with ``algo``, ``dim``, ``save_id`` and ``rows_seen``."""
    metadata = create_local_df(
        results.sparkSession,
        [model.as_row() | {"model": index} for index, model in enumerate(models)],
        "model int, algo string, dim int, save_id bigint, rows_seen bigint",
    )
    return metadata.join(results, "model", how).drop("model")


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add the total ``n`` and the four classification metrics to confusion counts."""
    return counts.select("*", confusion_total().alias("n"), *classification_metrics())


def summarize_scores(scored: DataFrame) -> DataFrame:
    """Aggregate ``label`` and ``score`` into one row of confusion counts and metrics."""
    return with_metrics(scored.agg(*confusion_counts()))


def summarize_models(scored: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Aggregate :func:`score_per_model` output into confusion counts and metrics per model."""
    counts = scored.groupBy("model").agg(*confusion_counts())
    return with_metrics(
        join_model_metadata(counts, models, "left").fillna(0, list(CONFUSION_COLUMNS))
    )


def unpivot_confusion_matrix(results: DataFrame, *keys: str) -> DataFrame:
    """Unpivot each result into four rows: ``cell`` name, count ``n``, ``share`` and ``percent``."""
    renamed = results.select(
        *keys,
        confusion_total().alias("total"),
        *(col(c).alias(CONFUSION_DISPLAY_NAMES[c]) for c in CONFUSION_COLUMNS),
    )
    cells = renamed.unpivot(
        [*keys, "total"], list(CONFUSION_DISPLAY_NAMES.values()), "cell", "n"
    )
    share = safe_divide("n", "total")
    percent = format_percent("n", "total")
    return cells.select(
        *keys, "cell", "n", share.alias("share"), percent.alias("percent")
    )


def evaluate_constant_baselines(df: DataFrame) -> DataFrame:
    """Evaluate the always-ham and always-spam baselines; ``majority`` flags the better one."""
    ham = col("ham")
    spam = col("spam")
    zero = lit(0).cast("bigint")
    baselines = stack(
        lit(2),
        *(lit("always_ham"), ham, zero, spam, zero, ham >= spam),
        *(lit("always_spam"), zero, ham, zero, spam, ham < spam),
    )
    counts = df.agg(*class_counts()).select(
        baselines.alias("baseline", *CONFUSION_COLUMNS, "majority")
    )
    return counts.select(
        "baseline", *CONFUSION_COLUMNS, *classification_metrics(), "majority"
    )


def sweep_thresholds(
    scored: DataFrame, n_models: int, reach: int, per_unit: int
) -> DataFrame:
    """Evaluate each ``model`` at every threshold ``step / per_unit`` with ``|step| <= reach``.

    Each row is bucketed by the first step at which it is no longer predicted as spam. Cumulative
    sums over that small histogram give the confusion counts and metrics for all thresholds.
    """
    first_ham_step = ceil(col("score") * per_unit)
    step = least(greatest(first_ham_step, lit(-reach)), lit(reach + 1)).cast("int")
    histogram = scored.groupBy("model", step.alias("step")).agg(*class_counts())
    empty_bins = [
        {"model": model, "step": step, "ham": 0, "spam": 0}
        for model in range(n_models)
        for step in range(-reach, reach + 1)
    ]
    padded = histogram.unionByName(
        create_local_df(scored.sparkSession, empty_bins, histogram.schema)
    )
    model_window = Window.partitionBy("model")
    cumulative_window = model_window.orderBy("step")
    confusion_cols = {
        "tn": F.sum("ham").over(cumulative_window),
        "fp": F.sum("ham").over(model_window) - F.sum("ham").over(cumulative_window),
        "fn": F.sum("spam").over(cumulative_window),
        "tp": F.sum("spam").over(model_window) - F.sum("spam").over(cumulative_window),
    }
    counts = (
        padded.groupBy("model", "step")
        .agg(*sum_counts(*CLASSES))
        .withColumns(confusion_cols)
    )
    threshold = (col("step") / per_unit).alias("threshold")
    in_range = counts.filter(col("step") <= reach)
    return in_range.select(
        "model", "step", threshold, *CONFUSION_COLUMNS, *classification_metrics()
    )


def estimate_auc(scored: DataFrame, quantiles: int = AUC_QUANTILES) -> DataFrame:
    """Return the approximate ROC ``auc`` and the ``ham`` and ``spam`` row counts per ``model``.

    Each class's scores are approximated by evenly spaced quantiles from a mergeable sketch, and
    the AUC is computed exactly on those. The error is at most ``0.7 / quantiles`` in each class's
    distribution and at most twice that in the AUC, regardless of tied scores.
    """
    midpoints = ", ".join(f"{(i + 0.5) / quantiles!r}D" for i in range(quantiles))
    sketch = expr(f"percentile_approx(score, array({midpoints}), {5 * quantiles})")
    sketches = scored.groupBy("model", "label").agg(
        count("*").alias("n"), sketch.alias("points")
    )
    points = sketches.select(
        "model", "label", "n", explode_outer("points").alias("score")
    )

    is_ham = col("label") == 0
    score_window = Window.partitionBy("model").orderBy("score")
    tie_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    n_ham_below = (
        count_if(is_ham).over(score_window) - count_if(is_ham).over(tie_window) / 2
    )
    return (
        points.withColumn("beaten", n_ham_below / quantiles)
        .groupBy("model")
        .agg(
            F.max(when(is_ham, col("n"))).alias("ham"),
            F.max(when(~is_ham, col("n"))).alias("spam"),
            when(bool_or(is_ham), avg(when(~is_ham, col("beaten")))).alias("auc"),
        )
    )
