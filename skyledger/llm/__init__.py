"""Text preprocessing for LLM training: filtering, deduplication, search, tokenization and packing.

All operators process text without truncation, treat null text as empty, and return empty output for
empty input. They read only the columns they specify, so other columns may have any name and contain
nulls. Each operator's docstring describes how it handles ties and duplicate rows.
"""
