"""Model specs, training, validation, scoring and analysis."""
