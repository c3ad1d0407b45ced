"""Utilities for scalable query plans: durable lineage truncation, size-checked broadcasts and salting."""
