"""The lake's jobs: entities, gold tables, ingest, analytics, graphs, similarity, models."""
