"""DuckDB SQL equivalents of the results sheet, ledger and hyperparameter search jobs."""

from barloom.functions.confusion import METRICS
from barloom.plans.evaluation_sql import (
    CLASSIFICATION_METRICS,
    METRICS_AS_OF_EACH_DAY,
    RUN_KEY,
    SCORING_DAYS,
)

_RECORDS = r"""
SELECT * REPLACE (try_cast(regexp_extract(exp_round, '^(\d{1,9})(,0)?$', 1) AS INT) AS exp_round),
       left(stock, -4) AS symbol
FROM results_ledger WHERE ends_with(stock, '.csv') AND model_name IS NOT NULL"""

_BIN_EDGE_PATTERN = r"-?(?:inf|\d+(?:\.\d+)?)"
_METRIC_HEADER_PATTERN = (
    r"^(?:Accuracy|(Recall|Precision|Preicision|F1)(Micro|Macro|Marco|Weighted))"
    rf"_(\d{{1,4}})Days_\[({_BIN_EDGE_PATTERN}(?:, {_BIN_EDGE_PATTERN})*)\]$"
)

TIDY_RESULTS = rf"""
SELECT entry_id, cell_no::INT AS cell_no, symbol, model_name, exp_round,
       if(part.measure = '', 'accuracy',
          lower(replace(replace(part.measure || '_' || part.mean, 'Preici', 'Preci'), 'Marco', 'Macro'))) AS metric,
       part.days::INT AS horizon,
       [edge::DOUBLE FOR edge IN string_split(part.edges, ', ') IF NOT ends_with(edge, 'inf')] AS inner_edges,
       'y_' || if(horizon IN (1, 5, 10), horizon, NULL) || 'd_'
            || CASE part.edges WHEN '-inf, 0, inf' THEN 'dir' WHEN '-inf, -1.5, 1.5, inf' THEN 'move' END
            AS target_name,
       replace(entry.cell, ',', '.')::DOUBLE AS metric_value
FROM (SELECT *, regexp_extract(entry.heading, '{_METRIC_HEADER_PATTERN}', ['measure', 'mean', 'days', 'edges']) AS part
      FROM (SELECT *, unnest(metric_cells) AS entry, generate_subscripts(metric_cells, 1) AS cell_no FROM ({_RECORDS})))
WHERE part.days != '' AND regexp_full_match(entry.cell, '\d+(,\d+)?')"""

_REPORTED_METRICS = [
    ("accuracy", "move"),
    ("precision_micro", "move"),
    ("precision_macro", "move"),
    ("precision_weighted", "move"),
    ("accuracy", "dir"),
]


def _pivot_metrics_sql(agg_expr: str) -> str:
    return ", ".join(
        f"{agg_expr} FILTER (metric = '{metric}' AND target_name = 'y_{h}d_{bin_set}') AS {metric}_y_{h}d_{bin_set}"
        for h in (1, 5, 10)
        for metric, bin_set in _REPORTED_METRICS
    )


_DURATION_PATTERN = r"^(\d+) days (\d\d):(\d\d):(\d\d(\.\d+)?)$"
_DURATION_SECONDS = ", ".join(
    " + ".join(
        f"try_cast(regexp_extract({name}_time, '{_DURATION_PATTERN}', {group}) AS DOUBLE) * {unit_seconds}"
        for group, unit_seconds in enumerate((86400, 3600, 60, 1), 1)
    )
    + f" AS {name}_seconds"
    for name in ("training", "prediction")
)

CLEAN_RESULTS_REPORT = f"""
SELECT entry_id, symbol, model_name, preprocessing, cross_validation, param_grid, figures.* EXCLUDE (entry_id),
       {_DURATION_SECONDS}, exp_round
FROM ({_RECORDS})
LEFT JOIN (SELECT entry_id, {_pivot_metrics_sql("arg_min(metric_value, cell_no)")} FROM ({TIDY_RESULTS}) GROUP BY ALL) figures
USING (entry_id)"""

APPEND_LEDGER_RESULTS = f"""
SELECT 'stored' AS origin, entry_id, NULL::BIGINT AS model_id, symbol, model_name, exp_round, target_name, metric,
       metric_value
FROM ({TIDY_RESULTS}) WHERE target_name IS NOT NULL
UNION ALL
SELECT 'new', NULL, model_id, symbol, model_name, exp_round, target_name, metric, metric_value
FROM (FROM ({CLASSIFICATION_METRICS}) UNPIVOT (metric_value FOR metric IN ({", ".join(METRICS)})))
LEFT JOIN (SELECT model_id, model_name, exp_round FROM saved_models) USING (model_id)
WHERE split_name = 'validation'"""

LEDGER_REPORT = f"""
SELECT origin, entry_id, model_id, NULL::VARCHAR AS run_key, symbol, model_name, exp_round,
       {_pivot_metrics_sql("max(metric_value)")}, NULL::DOUBLE AS training_seconds, NULL::DOUBLE AS prediction_seconds
FROM ({APPEND_LEDGER_RESULTS}) GROUP BY origin, entry_id, model_id, symbol, model_name, exp_round"""

LEDGER_RUN_HISTORY = f"""
FROM (SELECT {RUN_KEY}, (row_number() OVER by_day)::INT AS version_no, scored_day,
             lead(scored_day) OVER by_day IS NULL AS is_latest, coalesce(n_rows, 0) AS n_rows, {", ".join(METRICS)}
      FROM ({SCORING_DAYS})
      LEFT JOIN (SELECT *, split_name AS scored_day FROM ({METRICS_AS_OF_EACH_DAY})) USING ({RUN_KEY}, scored_day)
      WINDOW by_day AS (PARTITION BY {RUN_KEY} ORDER BY scored_day))
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN ({", ".join(METRICS)}))"""

_ACCURACIES = f"""
FROM ({TIDY_RESULTS}) WHERE metric = 'accuracy' AND target_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_id, target_name ORDER BY cell_no) = 1"""

BEST_VS_BASELINE = f"""
WITH entries AS ({_ACCURACIES}),
best AS (
    SELECT symbol, target_name, count(*) OVER contest AS n_entries, entry_id, model_name, metric_value AS best_accuracy
    FROM entries WHERE model_name NOT IN ('Dummy', 'Random')
    WINDOW contest AS (PARTITION BY symbol, target_name)
    QUALIFY row_number() OVER (contest ORDER BY metric_value DESC, entry_id) = 1),
dummies AS (
    SELECT symbol, target_name, arg_max(metric_value, entry_id) AS dummy_accuracy
    FROM entries WHERE model_name = 'Dummy' GROUP BY ALL)
SELECT *, best_accuracy > dummy_accuracy AS beats_dummy FROM best LEFT JOIN dummies USING (symbol, target_name)"""

MODEL_FAMILY_LEADERBOARD = f"""
SELECT model_name, target_name, sum(n_entries)::BIGINT AS n_entries, count(*) AS n_symbols,
       avg(result) AS mean_accuracy, count(*) FILTER (place = 1) AS n_wins
FROM (SELECT model_name, target_name, count(*) AS n_entries, max(metric_value) AS result,
             rank() OVER (PARTITION BY symbol, target_name ORDER BY max(metric_value) DESC) AS place
      FROM ({_ACCURACIES}) GROUP BY model_name, target_name, symbol)
GROUP BY model_name, target_name"""

_MEASURES = ("score", "fit_seconds", "score_seconds")
_FINITE_MEASURES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in _MEASURES
)

CV_SUMMARY = f"""
WITH candidates AS (
    SELECT search_id, candidate_no,
           {", ".join(f"max(score) FILTER (fold_no = {fold}) AS score_{fold}" for fold in range(5))},
           if(count(score) = 5, avg(score), NULL) AS mean_score,
           if(count(score) = 5, stddev_pop(score), NULL) AS score_deviation, NULL AS score_rank,
           avg(fit_seconds) AS mean_fit_seconds, stddev_pop(fit_seconds) AS fit_seconds_deviation,
           avg(score_seconds) AS mean_score_seconds, stddev_pop(score_seconds) AS score_seconds_deviation
    FROM (SELECT DISTINCT search_id, candidate_no, fold_no, {_FINITE_MEASURES} FROM fold_scores WHERE fold_no BETWEEN 0 AND 4)
    GROUP BY search_id, candidate_no)
SELECT * REPLACE (
    (SELECT 1 + count(*) FROM candidates rival
     WHERE rival.search_id = own.search_id AND rival.mean_score - coalesce(own.mean_score, '-inf') > 1e-9
    )::INT AS score_rank)
FROM candidates own"""

PARAMETER_EFFECTS = f"""
WITH first_folds AS (
    FROM fold_scores WHERE fold_no BETWEEN 0 AND 4
    QUALIFY row_number() OVER (PARTITION BY search_id, candidate_no ORDER BY fold_no) = 1),
settings AS (
    SELECT DISTINCT search_id, candidate_no, model_name, target_name, param.param_name,
           coalesce(param.setting, 'None') AS setting
    FROM (SELECT *, unnest(params) AS param FROM first_folds) WHERE param.param_name IS NOT NULL)
SELECT model_name, target_name, param_name, setting, count(*) AS n_candidates,
       count(*) - count(mean_score) AS n_failed, count(mean_score) FILTER (score_rank = 1) AS n_best,
       avg(mean_score) AS mean_score
FROM settings JOIN ({CV_SUMMARY}) USING (search_id, candidate_no)
GROUP BY model_name, target_name, param_name, setting"""
