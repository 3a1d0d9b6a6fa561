"""Text preprocessing for language-model training: cleaning, deduplication, mixing and encoding.

The rest of the library does not depend on this subpackage. See README.md in this directory for its operators.
"""
