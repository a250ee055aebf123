"""Readers: typed input tables, text files and watched folders, as batch or streaming DataFrames."""
