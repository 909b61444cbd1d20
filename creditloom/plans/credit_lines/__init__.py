"""Behavioural features, exposure and anomaly detection for credit lines."""
