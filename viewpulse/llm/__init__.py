"""Preparation of training data for language models: cleaning, duplicates, scoring, formatting, packing.

Each module holds one operator on DataFrames and a job that applies it to the
stored tables. Operators read only the columns they name, so other columns may
have any names.
"""
