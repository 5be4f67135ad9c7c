"""Prepare text for language-model training: filter, deduplicate, redact, mix, tokenise and shard.

Nothing else in the library depends on this subpackage. README.md in this folder describes the operators.
"""
