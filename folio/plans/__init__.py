"""End-to-end jobs over a folder of tables.

Every public function here takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``book_files``, ``book_lines``, ``stop_words``, ``similarity_requests`` and
``file_removals``, one Parquet file each) and returns a DataFrame.
"""
