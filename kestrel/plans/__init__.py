"""Jobs over a dataset folder holding one parquet file per input table.

Every public job takes (spark, dataset_folder) and returns a DataFrame; report jobs also write
their outputs (tables, text reports, models) to a fresh folder under the checkpoint root, or to
an ``output_dir`` when given. ``*_SQL`` constants state expected results in DuckDB SQL.
"""
