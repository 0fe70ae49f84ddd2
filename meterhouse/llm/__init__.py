"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring and tokenisation.

The rest of the library does not depend on this package. See this package's ``README.md`` for an overview.
"""
