"""Compose the operators into the lazily evaluated query plans for a daily run."""
