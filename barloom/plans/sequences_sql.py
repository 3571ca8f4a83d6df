"""DuckDB SQL equivalents of the jobs that process logged sequence model outputs."""

from barloom.plans.evaluation_sql import RUN_KEY, TRUE_CLASSES, split_accuracy_sql

MOST_PROBABLE_CLASS = f"""
SELECT DISTINCT {RUN_KEY}, split_name, trade_date, if(valid, list_position(probs, list_max(probs)), NULL) AS predicted,
       if(valid, list_max(probs), NULL) AS confidence
FROM (SELECT *, CASE WHEN ends_with(target_name, '_dir') THEN 2 WHEN ends_with(target_name, '_move') THEN 3 END AS k,
             len(probs) = k AND len([p FOR p IN probs IF isfinite(p)]) = k AS valid
      FROM sequence_outputs)"""

EVALUATE_SEQUENCE_MODELS = split_accuracy_sql(f"""
FROM ({MOST_PROBABLE_CLASS}) JOIN ({TRUE_CLASSES}) USING (symbol, target_name, trade_date)
WHERE predicted IS NOT NULL""")
