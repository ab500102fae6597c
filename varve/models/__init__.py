"""Features, estimators and evaluation metrics for models trained on customer history."""
