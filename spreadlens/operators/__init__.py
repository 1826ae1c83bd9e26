"""DataFrame-to-DataFrame operators: ingest, cascades, metrics, ranking, features."""
