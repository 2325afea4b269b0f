"""Jobs that prepare text for training language models: quality filtering,
de-duplication, decontamination, markup and transcript parsing, tokenization
and compressed token files.

Each module holds one job; a ``*_job(spark, data_dir)`` function applies it
to a whole table, and the functions beside it take DataFrames.
"""
