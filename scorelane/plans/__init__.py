"""Training, batch-scoring, evaluation and lookup jobs.

Functions named after a job take ``(spark, data_dir)``: they read the named
tables of ``data_dir`` and return a DataFrame.  Trained models are kept under
the session's shared folder, keyed by the input they were trained on, so a
scoring job reuses the model its trainer saved.
"""
