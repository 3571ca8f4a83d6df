"""SQL expressions for confusion matrices and the metrics derived from them.

A matrix is a nested array of counts, indexed by true class and then by predicted class. It is a fixed-size
partial aggregate, so computing all metrics for a group takes one small shuffle.
"""

from barloom.functions.numbers import array_expr, double_literal, safe_divide, total

METRICS = (
    "accuracy",
    *(
        f"{name}_{average}"
        for name in ("recall", "precision", "f1")
        for average in ("micro", "macro", "weighted")
    ),
)
PRECISION_METRICS = ("precision_micro", "precision_macro", "precision_weighted")


def confusion_matrix_agg(
    n_classes: int, predicted: str = "predicted", condition: str = "true"
) -> str:
    """Build an aggregate that counts rows matching ``condition`` by ``true_class`` and ``predicted``."""
    classes = range(1, n_classes + 1)
    return array_expr(
        array_expr(
            f"count_if({condition} AND true_class = {row} AND {predicted} = {column})"
            for column in classes
        )
        for row in classes
    )


def confusion_matrix_from_arrays(
    true_classes: str, predicted: str, n_classes: str | int
) -> str:
    """Build a confusion matrix from a row's parallel arrays of true and predicted classes."""
    classes = f"sequence(1, {n_classes})"
    predictions_by_label = f"transform({classes}, k -> filter({predicted}, (p, i) -> {true_classes}[i] = k))"
    class_counts = (
        f"transform({classes}, k -> bigint(size(said) - size(array_remove(said, k))))"
    )
    return f"transform({predictions_by_label}, said -> {class_counts})"


def matrix_total(matrix: str) -> str:
    """Sum all counts in a confusion matrix."""
    return total(f"flatten({matrix})", "0L")


def accuracy(matrix: str) -> str:
    """Compute the fraction of correct predictions; null for an empty matrix."""
    return f"try_divide({total(f'transform({matrix}, (row, i) -> row[i])', '0L')}, {matrix_total(matrix)})"


def class_scores(matrix: str) -> str:
    """Build one struct per class with its counts, precision, recall and F1. Undefined metrics are 0."""
    n_predicted = total(f"transform({matrix}, other -> other[i])", "0L")
    counts = f"""transform({matrix}, (row, i) -> named_struct(
        'n_true', {total("row", "0L")}, 'n_predicted', {n_predicted}, 'n_hits', row[i]))"""
    return f"""transform({counts}, (c, i) -> named_struct(
        'class_no', i + 1, 'n_true', c.n_true, 'n_predicted', c.n_predicted, 'n_hits', c.n_hits,
        'class_precision', {safe_divide("c.n_hits", "c.n_predicted")},
        'class_recall', {safe_divide("c.n_hits", "c.n_true")},
        'class_f1', {safe_divide("2 * c.n_hits", "c.n_true + c.n_predicted")}))"""


def metric(name: str, scores: str) -> str:
    """Compute one of ``METRICS`` from :func:`class_scores`; null for an empty matrix.

    Macro averages cover only classes present in the labels or predictions. With one label per row, the
    micro averages and weighted recall equal accuracy.
    """

    def sum_over_classes(term: str) -> str:
        return f"aggregate({scores}, 0D, (subtotal, c) -> subtotal + {term})"

    base_metric, _, average = name.partition("_")
    if average == "macro":
        terms = f"c.class_{base_metric}", "sign(c.n_true + c.n_predicted)"
    elif average == "weighted" and base_metric != "recall":
        terms = f"c.class_{base_metric} * c.n_true", "c.n_true"
    else:
        terms = "c.n_hits", "c.n_true"
    return f"try_divide({sum_over_classes(terms[0])}, {sum_over_classes(terms[1])})"


def accuracy_threshold(majority_accuracy: str, margin: float, cap: float) -> str:
    """Compute the accuracy required to keep a model: the majority baseline plus ``margin``, at most ``cap``."""
    return (
        f"least({majority_accuracy} + {double_literal(margin)}, {double_literal(cap)})"
    )
