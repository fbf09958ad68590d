"""Operators that prepare large text and vector collections for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a folder of tables.
"""
