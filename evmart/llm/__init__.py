"""Preparation of text and vector tables for training language models.

Each module holds one operation on DataFrames; ``queries`` applies them to a
folder of tables. The rest of the package does not depend on this one.
"""
