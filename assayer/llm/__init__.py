"""Operators that prepare training text: near-duplicates, repeats, tokens, licences, toxicity."""
