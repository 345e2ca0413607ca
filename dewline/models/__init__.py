"""Training, persistence and inference for statistical device models."""
