"""End-to-end jobs that read inputs and write results: prepare, train, evaluate, predict and refresh."""
