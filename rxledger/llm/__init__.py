"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; :mod:`rxledger.llm.jobs`
applies them to the tables of a data folder.
"""
