"""DataFrame transformations. All plants are processed in a single table, with `plant_id` as a key column."""
