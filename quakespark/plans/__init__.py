"""Complete jobs: each takes a folder of input tables and returns its result as a DataFrame.

Inputs are Parquet tables named ``quake_log``, ``feed_snapshots``,
``waveform_samples`` and ``event_store`` inside that folder.  Jobs that
write tables, datasets, models or checkpoints keep them under the session's
shared folder (``spark.checkpoint.dir``), in a sub-folder per input.
"""
