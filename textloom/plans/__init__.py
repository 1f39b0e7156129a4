"""Named jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the tables as ``<root>/<name>.parquet``: ``train_texts``,
``dev_texts``, ``test_texts`` (labelled and unlabelled text rows),
``csv_files`` (raw CSV deliveries), ``runs``, ``run_labels`` and
``eval_logits`` (what training runs logged).
"""
