"""MLlib pipelines, tuning, evaluation and the model registry."""
