"""Operators that turn crawled text into training data for language models.

Each module holds one operator over DataFrames of any width, and one job that
applies it to the ``documents`` or ``pages`` table of a folder. The functions
name the text column they read, keep all other columns, and treat a null text
as an empty one.
"""
