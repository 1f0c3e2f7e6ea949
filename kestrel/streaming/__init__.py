"""Incremental jobs: file-stream aggregates with exactly-once result tables, an appended
adjacency table, and a file-ledger upsert store for per-station partial sums."""
