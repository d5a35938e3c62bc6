"""Preparing text for language-model training: filters, copies, tokens, chats and pages.

Each module holds one operator as DataFrame or column functions; ``jobs`` applies
them to the tables of a folder. Nothing else in the library imports this package.
"""
