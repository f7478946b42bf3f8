"""Jobs that write data: persona publishing, CSV ingestion and incremental table updates.

Each job takes an ``output_dir`` and can be safely resumed or rerun with the same directory. If it
is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""
