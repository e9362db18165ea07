"""Training, tuning, explanation, persistence and scoring of per-plant models. Models are stored as table rows."""
