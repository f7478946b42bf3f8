"""Structured Streaming jobs.

Each job processes all available data and returns its output table. Rerunning it with the same
``output_dir`` resumes from the checkpoint, so scheduled runs keep the table up to date.

Rows can arrive weeks late and must not be dropped, so no job sets a watermark or keeps state only
in memory. When a row's date determines what it can affect, history is stored in tables partitioned
by month and each batch reads only the affected partitions. Otherwise, state is stored in RocksDB.
"""
