"""Boosted-tree risk models on MLlib: preprocessing, training, persistence, explainability and outlier detection."""
