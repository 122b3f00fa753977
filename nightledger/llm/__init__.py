"""Preparing text corpora for training: one module per operator.

Every operator takes DataFrames with named columns, reads only the columns it names (extra columns, whatever
their names, never reach it), and keeps intermediate results as tables below the session's shared folder.
"""
