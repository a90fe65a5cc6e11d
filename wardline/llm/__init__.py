"""Jobs that turn raw text, chat and embedding tables into training data.

Every module holds one operation over Spark DataFrames; ``queries`` applies each of them to a whole
table. Nothing outside this package imports it.
"""
