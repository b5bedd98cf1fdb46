"""Load, validate and compare standard vocabulary releases, and traverse their hierarchies."""
