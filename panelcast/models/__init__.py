"""Time-based splitting, training, scoring and evaluation for growth models."""
