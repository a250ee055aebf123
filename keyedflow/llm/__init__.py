"""Preparation of text corpora for language-model training: cleaning, deduplication, scoring, mixing and search.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to the tables of a folder.
"""
