"""Training, selection, publishing and inference for forecast models."""
