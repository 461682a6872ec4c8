"""Stockout prediction: the probability that an in-stock position runs out within a week."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    ceil,
    col,
    datediff,
    expr,
    lit,
    pmod,
    when,
)

from tillstar.analytics.stock import MISSING_COUNT_SENTINEL
from tillstar.models.positions import POSITION_KEYS
from tillstar.session import reliable_checkpoint

LOOKBACK_WEEKS = 4

# Decreases between stock counts measure demand including shrinkage, even on days with a missing sales file.
# Units appear only in ratios or saturating transforms, so a depot is not scored as low risk just for its size.
FEATURES = (
    "1 / sqrt(units_on_hand)",
    "in_transit / (double(in_transit) + units_on_hand)",
    "double(in_transit > 0)",
    "1 / sqrt(1 + daily_fall)",
    "ln(cover_days)",
    "exp(-cover_days / 3)",
    "exp(-cover_days / 10)",
    "if(in_transit > 0, exp(-cover_days / 5), 0)",
    "week_fall / (week_fall + units_on_hand)",
    "days_in_transit / 7",
    "out_share",
)


def _weekly_stock(inventory: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate inventory snapshots by position and week, where week 0 ends on `cutoff`.

    The same aggregation deduplicates recounts by keeping each day's lowest count.
    Stock decreases are computed between actual counts, skipping sentinel values.
    """
    snapshots = inventory.filter(
        "units_on_hand IS NOT NULL AND snapshot_date IS NOT NULL"
    )
    day_offset = datediff("snapshot_date", lit(cutoff))
    daily_levels = [
        F.min(when(col("day_no") == day_no, col("units_on_hand")))
        for day_no in range(7)
    ]
    decreases_sql = (
        "transform(counted, (level, at) -> double(get(counted, at - 1)) - level)"
    )
    return (
        snapshots.withColumns(
            {"week": ceil(day_offset / 7), "day_no": pmod(day_offset - 1, 7)}
        )
        .groupBy(*POSITION_KEYS, "week")
        .agg(
            array_compact(array(*daily_levels)).alias("levels"),
            daily_levels[-1].alias("units_on_hand"),
            expr(
                "greatest(max(if(day_no = 6, units_in_transit, NULL)), 0) AS in_transit"
            ),
            expr(
                "bit_count(bit_or(if(units_in_transit > 0, shiftleft(1, day_no), 0))) AS days_in_transit"
            ),
        )
        .withColumn("counted", array_remove("levels", MISSING_COUNT_SENTINEL))
        .selectExpr(
            "* EXCEPT (levels, counted)",
            f"aggregate({decreases_sql}, 0D, (total, fall) -> total + greatest(fall, 0)) AS week_fall",
            "size(filter(levels, level -> level <= 0)) AS out_days",
            "size(levels) AS days",
        )
    )


def build_weekly_examples(inventory: DataFrame, cutoff: date) -> DataFrame:
    """Build one example per position and week that ends in stock, through week 0, which ends on `cutoff`.

    `features` are computed as of the week's last day. The label `ran_out` flags a stockout in the
    following week, and is null if that week has no stock count.
    """
    week_window = Window.partitionBy(*POSITION_KEYS).orderBy("week")
    lookback_window = week_window.rangeBetween(1 - LOOKBACK_WEEKS, 0)
    features = array(*map(expr, FEATURES)).alias("features")
    return (
        _weekly_stock(inventory, cutoff)
        .withColumns(
            {
                "daily_fall": F.sum("week_fall").over(lookback_window)
                / F.sum("days").over(lookback_window),
                "out_share": F.sum("out_days").over(lookback_window)
                / F.sum("days").over(lookback_window),
                "ran_out": F.sum("out_days").over(week_window.rangeBetween(1, 1)) > 0,
            }
        )
        .filter("week <= 0 AND units_on_hand > 0")
        .withColumn("cover_days", expr("units_on_hand / (daily_fall + 0.05)"))
        .select(*POSITION_KEYS, "week", "units_on_hand", "ran_out", features)
    )


def predict_stockouts(inventory: DataFrame, cutoff: date) -> DataFrame:
    """Predict `risk` for each position in stock on `cutoff`, using logistic regression fitted on earlier weeks.

    `inventory` needs no preprocessing beyond cleaning. Unless the training data contains both classes,
    every position gets the same risk.
    """
    examples = reliable_checkpoint(
        build_weekly_examples(inventory, cutoff)
    ).withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("ran_out").cast("double"),
        }
    )
    train_df = examples.filter("week < 0 AND ran_out IS NOT NULL")
    current_df = examples.filter("week = 0")
    n_examples, n_stockouts = train_df.selectExpr(
        "count(*)", "count_if(ran_out)"
    ).first()
    if 0 < n_stockouts < n_examples:
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(train_df)
        scored_df = model.transform(current_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored_df = current_df.withColumn(
            "risk", lit((n_stockouts + 1) / (n_examples + 2))
        )
    return scored_df.select(*POSITION_KEYS, "units_on_hand", "ran_out", "risk")


def prediction_scores(predictions: DataFrame) -> dict[str, float | None]:
    """Return counts and ROC AUC for labelled predictions. The AUC is None unless both classes are present."""
    n_rows, n_stockouts = predictions.selectExpr(
        "count(*)", "count_if(ran_out)"
    ).first()
    auc = None
    if 0 < n_stockouts < n_rows:
        labelled_df = predictions.selectExpr("risk", "double(ran_out) AS label")
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            labelled_df
        )
    return {"test_rows": n_rows, "stockouts": n_stockouts, "auc": auc}
