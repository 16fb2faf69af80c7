"""Boosted trees, logistic stacking, hyperparameter tuning and model persistence on MLlib."""
