"""Readers and writers: plain and compressed text, station CSV, page dumps, checklist CSV,
LIBSVM files, parquet and bucketed tables, stored graphs, report layouts and prediction CSV."""
