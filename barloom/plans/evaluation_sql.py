"""DuckDB reference queries for the evaluation jobs."""

from barloom.plans.labels_sql import (
    CAPTIONS,
    CLASS_WEIGHTS,
    CLASSES,
    FORWARD_RETURNS,
    LONG_DIRECTION_LABELS,
)

RUN_KEY = "model_id, symbol, target_name"
_GROUP_KEY = f"{RUN_KEY}, split_name"

TRUE_CLASSES = f"""
SELECT * FROM (SELECT symbol, trade_date, adj_close AS price, {CLASSES} FROM ({FORWARD_RETURNS}))
UNPIVOT (true_class FOR target_name IN (COLUMNS('^y_')))"""

ATTACH_PREDICTIONS = f"""
SELECT {RUN_KEY}, trade_date, split_name, price, true_class, predicted, predicted = true_class AS hit
FROM (FROM predictions QUALIFY row_number() OVER (PARTITION BY {RUN_KEY}, trade_date ORDER BY scored_at DESC) = 1)
JOIN ({TRUE_CLASSES}) USING (symbol, target_name, trade_date)
WHERE predicted BETWEEN 1 AND if(ends_with(target_name, 'dir'), 2, 3)"""


def _per_class_metrics_sql(predictions_sql: str) -> str:
    return f"""
    SELECT *, n_hits / greatest(n_predicted, 1) AS class_precision, n_hits / greatest(n_true, 1) AS class_recall,
           2 * n_hits / (n_true + n_predicted) AS class_f1,
           n_predicted / sum(n_predicted) OVER (PARTITION BY {_GROUP_KEY}) AS predicted_share
    FROM (SELECT {_GROUP_KEY}, class_no, count(*) FILTER (true_class = class_no) AS n_true,
                 count(*) FILTER (predicted = class_no) AS n_predicted,
                 count(*) FILTER (predicted = true_class) AS n_hits
          FROM (SELECT *, unnest(list_distinct([true_class, predicted])) AS class_no FROM ({predictions_sql}))
          GROUP BY ALL)"""


def _metrics_sql(predictions_sql: str) -> str:
    averages = ", ".join(
        f"""accuracy AS {metric}_micro, avg(class_{metric}) AS {metric}_macro,
            sum(class_{metric} * n_true) / n_rows AS {metric}_weighted"""
        for metric in ("recall", "precision", "f1")
    )
    return f"""
    SELECT {_GROUP_KEY}, sum(n_true)::BIGINT AS n_rows, sum(n_hits) / n_rows AS accuracy, {averages}
    FROM ({_per_class_metrics_sql(predictions_sql)}) GROUP BY {_GROUP_KEY}"""


def split_accuracy_sql(predictions_sql: str) -> str:
    """Return SQL for each run's train and validation metrics, given a query of predictions with their true classes."""
    train_filter = "FILTER (split_name = 'train')"
    validation_filter = "FILTER (split_name = 'validation')"
    return f"""
    SELECT {RUN_KEY}, coalesce(max(n_rows) {train_filter}, 0) AS n_train, coalesce(max(n_rows) {validation_filter}, 0) AS n_validation,
           max(accuracy) {train_filter} AS train_accuracy, max(accuracy) {validation_filter} AS validation_accuracy,
           max(precision_macro) {validation_filter} AS precision_macro,
           max(precision_weighted) {validation_filter} AS precision_weighted
    FROM ({_metrics_sql(predictions_sql)}) WHERE split_name IN ('train', 'validation') GROUP BY {RUN_KEY}"""


PER_CLASS_METRICS = _per_class_metrics_sql(ATTACH_PREDICTIONS)
CLASSIFICATION_METRICS = _metrics_sql(ATTACH_PREDICTIONS)
TRAIN_VALIDATION_ACCURACY = split_accuracy_sql(ATTACH_PREDICTIONS)

_SCORED_DAY = "make_timestamp(epoch_us(scored_at))::DATE"
SCORING_DAYS = f"""
SELECT DISTINCT {RUN_KEY}, {_SCORED_DAY} AS scored_day FROM predictions
WHERE split_name = 'validation' AND regexp_full_match(target_name, 'y_(1|5|10)d_(dir|move)')"""

# Recompute the metrics from scratch as of each scoring day, treating the day as its own split.
METRICS_AS_OF_EACH_DAY = _metrics_sql(
    f"""
SELECT {RUN_KEY}, scored_day AS split_name, true_class, predicted
FROM (FROM predictions JOIN ({SCORING_DAYS}) USING ({RUN_KEY}) WHERE {_SCORED_DAY} <= scored_day
      QUALIFY row_number() OVER (PARTITION BY {RUN_KEY}, trade_date, scored_day ORDER BY scored_at DESC) = 1) logged
JOIN ({TRUE_CLASSES}) USING (symbol, target_name, trade_date)
WHERE logged.split_name = 'validation' AND predicted BETWEEN 1 AND if(ends_with(target_name, 'dir'), 2, 3)"""
)

CONFUSION_MATRICES = f"""
SELECT {_GROUP_KEY}, truth.class_no AS true_class, guess.class_no AS predicted, truth.caption AS true_caption,
       guess.caption AS predicted_caption,
       count(*) FILTER (judged.true_class = truth.class_no AND judged.predicted = guess.class_no) AS n_rows,
       n_rows / nullif(count(*) FILTER (judged.true_class = truth.class_no), 0) AS row_share
FROM ({ATTACH_PREDICTIONS}) judged
JOIN ({CAPTIONS}) truth USING (target_name) JOIN ({CAPTIONS}) guess USING (target_name)
GROUP BY {_GROUP_KEY}, truth.class_no, guess.class_no, truth.caption, guess.caption"""

_MAJORITY_CLASSES = f"""
SELECT symbol, target_name, sum(n_rows)::BIGINT AS n_train, max(class_no) FILTER (is_majority) AS majority_class
FROM ({CLASS_WEIGHTS}) GROUP BY ALL"""

MAJORITY_BASELINE = f"""
SELECT symbol, target_name, n_train, count(*) AS n_validation, majority_class,
       count(*) FILTER (class_no = majority_class) / count(*) AS accuracy,
       accuracy / (1 + count(DISTINCT class_no) FILTER (class_no != majority_class)) AS precision_macro,
       accuracy * accuracy AS precision_weighted
FROM ({LONG_DIRECTION_LABELS}) JOIN ({_MAJORITY_CLASSES}) USING (symbol, target_name)
WHERE split_name = 'validation' GROUP BY symbol, target_name, n_train, majority_class"""

BASELINE_GATE = f"""
SELECT {RUN_KEY}, count(*) AS n_rows, count(*) FILTER (hit) / n_rows AS accuracy, majority_class,
       count(*) FILTER (true_class = majority_class) / n_rows AS majority_accuracy,
       least(majority_accuracy + 0.1, 0.9) AS gate, accuracy >= gate AS passed
FROM ({ATTACH_PREDICTIONS}) JOIN ({_MAJORITY_CLASSES}) USING (symbol, target_name)
WHERE split_name = 'validation' GROUP BY {RUN_KEY}, majority_class"""

EXPORT_GATED_REPORTS = f"""
SELECT {RUN_KEY}, 'true: ' || true_caption AS row_caption, 'pred: ' || predicted_caption AS column_caption, n_rows
FROM ({CONFUSION_MATRICES}) SEMI JOIN (FROM ({BASELINE_GATE}) WHERE passed) USING ({RUN_KEY})
WHERE split_name = 'validation'"""

SELECT_THEN_TEST = f"""
WITH metrics AS ({CLASSIFICATION_METRICS}),
winners AS (
    SELECT *, count(*) OVER contest AS n_models FROM metrics WHERE split_name = 'validation'
    WINDOW contest AS (PARTITION BY symbol, target_name)
    QUALIFY row_number() OVER (contest ORDER BY accuracy DESC, model_id) = 1)
SELECT symbol, target_name, n_models, model_id, model_name, winners.accuracy AS validation_accuracy,
       coalesce(tested.n_rows, 0) AS n_test, tested.accuracy AS test_accuracy
FROM winners LEFT JOIN (FROM metrics WHERE split_name = 'test') tested USING ({RUN_KEY})
LEFT JOIN (SELECT model_id, model_name FROM saved_models) USING (model_id)"""
