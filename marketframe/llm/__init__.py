"""Jobs that prepare text corpora for language-model training.

Each module holds one operator as functions of DataFrames, and the job that
applies it to the ``documents`` (or another text) table of a tables folder.
"""
