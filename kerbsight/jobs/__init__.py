"""Batch entry points: each reads its input, runs operators and writes its result."""
