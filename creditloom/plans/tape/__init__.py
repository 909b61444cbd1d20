"""Profile the servicing tape and prepare it for modelling."""
