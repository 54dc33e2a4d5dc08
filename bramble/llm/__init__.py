"""Operators for preparing language-model training data at scale.

Each module holds one operator on DataFrames; ``queries`` binds them to a
folder of Parquet tables and condenses their output into reports.
"""
