"""Operators of a large-scale training-data pipeline.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the ``documents`` and ``embeddings`` tables with production settings.
"""
