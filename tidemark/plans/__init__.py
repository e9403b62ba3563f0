"""Named jobs over a folder of tables.

Each public job here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write
(snapshots, batches, lake tables) write under the session's lake root
(``tidemark.lake.root``, else a folder under ``spark.checkpoint.dir``), in a
fresh folder per run.
"""
