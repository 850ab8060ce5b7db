"""Readers that parse stored objects, queue messages and control files into DataFrames."""
