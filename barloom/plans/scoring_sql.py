"""DuckDB SQL for the expected result of a model store round trip."""

MODEL_STORE_RELOAD = """
SELECT model_id, symbol, target_name, model_name, stages, stump_no, feature, threshold, left_shares, right_shares
FROM saved_models LEFT JOIN model_stumps USING (model_id)"""
