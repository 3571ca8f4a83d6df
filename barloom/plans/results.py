"""Jobs that store and summarise experiment results: the results sheet, the ledger and hyperparameter searches.

The results sheet is read from the ``results_ledger`` table, or from the CSV file passed as ``csv``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.series import date_literal, to_utc_date
from barloom.operators import searches, sheet
from barloom.operators.baselines import score_baselines
from barloom.operators.features import IS_VALIDATION, build_label_table
from barloom.operators.history import compute_metrics_history
from barloom.operators.predictions import RUN_KEY
from barloom.operators.relational import salted_join
from barloom.plans import evaluation
from barloom.session import resolve_output_dir, repartition_if_needed
from barloom.sources.inputs import read_bars, read_table
from barloom.sources.ledger import Ledger
from barloom.sources.reports import read_report, read_results_sheet, write_report
from barloom.sources.tables import Table, overwrite_table


def _read_ledger_entries(
    spark: SparkSession, data_dir: str, csv: str | None
) -> DataFrame:
    entries = (
        read_table(spark, data_dir, "results_ledger")
        if csv is None
        else read_results_sheet(spark, csv)
    )
    return repartition_if_needed(entries, "entry_id")


def tidy_results(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Convert the sheet to long format: one row per valid cell, with the metric and target parsed from its header.

    Writes non-record lines and unparseable cells to the ``set_aside`` table.
    """
    entries = _read_ledger_entries(spark, data_dir, csv)
    Table(
        spark, f"{resolve_output_dir(spark, output, 'tidy_results')}/set_aside"
    ).replace(sheet.get_rejected_entries(entries))
    return sheet.parse_metric_cells(entries)


def clean_results_report(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Reduce the sheet to the metrics that analysts compare, with one typed row per record.

    Writes the ``report`` CSV, and saves non-record lines to the ``set_aside`` table.
    """
    output = resolve_output_dir(spark, output, "clean_results_report")
    entries = _read_ledger_entries(spark, data_dir, csv)
    Table(spark, f"{output}/set_aside").replace(sheet.get_non_record_lines(entries))
    report = overwrite_table(sheet.build_report(entries), f"{output}/records")
    write_report(report, f"{output}/report")
    return report


def baseline_report(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    seed: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Recompute the majority-class and random baselines for comparison in the results report.

    Writes the ``report`` CSV: the cleaned sheet plus new ``Dummy`` and ``Random`` rows for each symbol.
    """
    output = resolve_output_dir(spark, output, "baseline_report")
    baselines = score_baselines(
        build_label_table(read_bars(spark, data_dir)), seed=seed
    )
    scores = overwrite_table(
        baselines.drop("n_train", "majority_class"), f"{output}/scores"
    )
    report = sheet.build_report(_read_ledger_entries(spark, data_dir, csv))
    write_report(
        report.unionByName(sheet.build_baseline_rows(scores), allowMissingColumns=True),
        f"{output}/report",
    )
    return scores


def append_ledger_results(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append the sheet's metrics and the validation metrics of the logged predictions to the ``ledger``.

    If a run's metrics have changed, all ten of its rows are appended again. Restarts are idempotent.
    """
    ledger = Ledger(
        spark, f"{resolve_output_dir(spark, output, 'append_ledger_results')}/ledger"
    )
    sheet_metrics = sheet.parse_metric_cells(
        _read_ledger_entries(spark, data_dir, csv)
    ).filter("target_name IS NOT NULL")
    ledger.append(
        sheet_metrics.selectExpr(
            "'stored' AS origin", "* EXCEPT (cell_no, horizon, inner_edges)"
        )
    )
    validation_metrics = evaluation.classification_metrics(spark, data_dir).filter(
        IS_VALIDATION
    )
    models = read_table(spark, data_dir, "saved_models").select(
        "model_id", "model_name", "exp_round"
    )
    ledger.record(
        salted_join(validation_metrics, models, ["model_id"], ["symbol"], "left")
    )
    return ledger.read().select(
        "origin",
        "entry_id",
        "model_id",
        "symbol",
        "model_name",
        "exp_round",
        "target_name",
        "metric",
        "metric_value",
    )


def ledger_report(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Pivot a ledger into a wide report with one row per run, using each run's latest entry.

    ``ledger`` is the ledger directory of any job. If omitted, :func:`append_ledger_results` builds one first.
    """
    if ledger is None:
        output = resolve_output_dir(spark, output, "ledger_report")
        append_ledger_results(spark, data_dir, output=output)
    return sheet.pivot_ledger(Ledger(spark, ledger or f"{output}/ledger").latest())


def ledger_run_history(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: str | None = None,
    last_day: date | str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Record each run's validation metrics in the ``ledger`` as of every day it was scored or rescored.

    Only UTC days up to ``last_day`` that are missing from the ledger are appended, so pass a day that has ended.
    Returns all dated entries, versioned per run; :func:`ledger_report` shows each run's latest version.
    """
    predictions = read_table(spark, data_dir, "predictions")
    eligible = (
        predictions
        if last_day is None
        else predictions.filter(
            f"{to_utc_date('scored_at')} <= {date_literal(last_day)}"
        )
    )
    run_ledger = Ledger(
        spark,
        ledger or f"{resolve_output_dir(spark, output, 'ledger_run_history')}/ledger",
    )
    run_ledger.record_days(
        compute_metrics_history(eligible, read_bars(spark, data_dir))
    )
    run_window = f"PARTITION BY {', '.join(RUN_KEY)}"
    return (
        run_ledger.read()
        .filter("scored_day IS NOT NULL")
        .selectExpr(
            *RUN_KEY,
            f"dense_rank() OVER ({run_window} ORDER BY scored_day) AS version_no",
            "scored_day",
            f"scored_day = max(scored_day) OVER ({run_window}) AS is_latest",
            "n_rows",
            "metric",
            "metric_value",
        )
    )


def compare_best_to_baseline(
    spark: SparkSession, data_dir: str, *, csv: str | None = None
) -> DataFrame:
    """Compare the sheet's best model with the latest majority-class baseline for each symbol and target."""
    return sheet.best_vs_baseline(_read_ledger_entries(spark, data_dir, csv))


def model_family_leaderboard(
    spark: SparkSession, data_dir: str, *, csv: str | None = None
) -> DataFrame:
    """Rank the sheet's model families by mean best accuracy and the number of symbols where they rank first."""
    return sheet.family_leaderboard(_read_ledger_entries(spark, data_dir, csv))


def cv_summary(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5, output: str | None = None
) -> DataFrame:
    """Aggregate the logged fold scores to one row per candidate, ranked within each search.

    Writes the unranked ``candidates`` table, and a ``report`` CSV with the summary and each candidate's params.
    """
    output = resolve_output_dir(spark, output, "cv_summary")
    scores = read_table(spark, data_dir, "fold_scores")
    candidates = overwrite_table(
        searches.candidate_summary(scores, ["search_id"], n_folds, ["params"]),
        f"{output}/candidates",
    )
    summary = searches.with_score_rank(candidates, ["search_id"]).select(
        "search_id",
        "candidate_no",
        *(f"score_{fold}" for fold in range(n_folds)),
        "mean_score",
        "score_deviation",
        "score_rank",
        "mean_fit_seconds",
        "fit_seconds_deviation",
        "mean_score_seconds",
        "score_seconds_deviation",
        "params",
    )
    write_report(summary, f"{output}/report")
    return read_report(spark, f"{output}/report", summary.schema).drop("params")


def parameter_effects(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5
) -> DataFrame:
    """Summarise the scores of each hyperparameter value across all logged searches, to guide the next grid."""
    return searches.parameter_effects(
        read_table(spark, data_dir, "fold_scores"), n_folds
    )
