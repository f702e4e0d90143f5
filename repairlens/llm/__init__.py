"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies the operators to tables in a folder. Nothing else in the
library imports this subpackage.
"""
