"""Operations that prepare text, web pages, vectors and chats for model training.

Each module holds one operation: a function on DataFrames with its own general
interface, and a thin query that applies it to a whole table of a data folder.
"""
