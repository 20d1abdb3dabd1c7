"""Operators that prepare text, chat, web and vector data for training language models.

Each module holds one operator as functions on DataFrames; ``jobs`` applies
them to the tables of a folder.  Nothing else in the library imports this
package.
"""
