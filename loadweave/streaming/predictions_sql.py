"""DuckDB reference query for the streaming ``predictions`` job's final table."""

from loadweave.plans.evaluation_sql import CLASSIFICATION_METRICS

STREAM_PREDICTION_METRICS = f"SELECT * EXCLUDE (accuracy, specificity, weighted_f1) FROM ({CLASSIFICATION_METRICS})"
