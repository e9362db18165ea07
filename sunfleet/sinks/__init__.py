"""Writers for reports, per-plant datasets and tables that are updated in place."""
