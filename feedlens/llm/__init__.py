"""Preparing text for language-model training: cleaning, deduplication, mixing, packing and scoring.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables and returns compact result rows.
"""
