"""Generic integrity operators over DataFrames.

Table and column names are parameters, so the same operator audits any
parent/child pair, judges any request feed and replays any state column.
"""
