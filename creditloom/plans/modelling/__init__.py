"""Training, scoring and explainability for the PD, LGD and EAD models."""
