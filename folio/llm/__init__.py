"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames with its own parameters, and at its end the
job that applies it to the tables of a data folder. Nothing outside this package imports it.
"""
