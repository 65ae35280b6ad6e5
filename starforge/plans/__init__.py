"""Ready-to-run queries and whole jobs.

Every query function takes ``(spark, data_dir)``: ``data_dir`` is a folder
holding one Parquet file per raw input (``song_data.parquet``,
``log_data.parquet``, ``event_csv.parquet``, ``players.parquet`` ...). Each
returns a DataFrame; jobs that write tables put them in a fresh folder under
the session's checkpoint folder and return a small report.
"""
