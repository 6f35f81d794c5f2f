"""Turn web pages and documents into training data for language models.

Spark handles partitioning, shuffles and joins. Within a task, text is processed in Arrow batches.
Nothing else in the library imports this package.
"""
