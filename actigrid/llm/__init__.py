"""Operators that turn crawled documents into training data for language models.

This package is self-contained apart from using the library's scratch storage, and no other
package depends on it.
"""
