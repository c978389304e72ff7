"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in Signalyard depends on this subpackage. ``queries`` applies each operator to a data folder.
"""
