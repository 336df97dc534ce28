"""Text preprocessing for language-model training: filtering, deduplication, decontamination and tokenisation.

See this package's README for the list of operators. Nothing else in the library depends on this package.
"""
