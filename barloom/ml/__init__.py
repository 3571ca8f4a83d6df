"""Distributed model training with Spark ML pipelines: keyed stages and hyperparameter search over calendar folds."""
