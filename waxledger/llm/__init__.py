"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and the names of their id and text columns. It reads only those
columns, so extra columns never conflict with it. ``queries`` applies each operator to a folder of
tables. The rest of the library does not depend on this subpackage.
"""
