"""Text and vector operators for preparing training data, as Spark jobs.

Each module holds one operator with its own general interface; ``queries``
applies them with production parameters to the tables ``documents``,
``embeddings`` and ``labels`` of a folder.
"""
