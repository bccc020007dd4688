"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames with the columns it names and keeps its own
module; ``queries`` applies each of them to a whole table of a folder.
"""
