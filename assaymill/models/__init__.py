"""Baseline models for evaluating the features, labels and folds."""
