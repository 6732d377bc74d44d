"""Whole jobs over a folder of input tables.

Every public function here takes ``(spark, tables_dir)`` and returns a
DataFrame; the folder holds ``usage_lines``, ``app_weight_lines``,
``profile_lines``, ``profile_store`` and ``panel_labels`` as Parquet.
"""
