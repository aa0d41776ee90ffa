"""Operators that turn a raw text corpus into training data for language models.

A *documents* table has ``doc_id`` and ``text`` columns, which may contain nulls or duplicates.
Extra columns of any name are ignored or passed through. Nothing else in the library imports this
package.
"""
