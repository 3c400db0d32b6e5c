"""Reusable table operators: counting and ranking, crash-level joins,
record versions, sketches, graph components and the risk model."""
