"""Operators that prepare text, web pages, chats and embeddings as language-model training data.

Every operator takes DataFrames and column names, works on whole tables, and
states in its docstring what it returns for NULLs, empty texts and repeated
rows. Wherever documents are compared, a document is identified by its id and
its text together: rows that repeat both get the same result.
"""
