"""Operators that turn a text corpus into training data for language models."""

from ledgerflow._shipping import ship_by_value

ship_by_value(__name__)
