"""Text corpus preparation for language models: filtering, scanning, deduplication and tokenisation.

No other part of the library imports this package.
"""
