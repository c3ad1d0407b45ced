"""Algorithms for directed graphs represented as edge lists ``(src, dst)`` with 64-bit vertex ids.

Signed graph algorithms also require a non-null ``is_friend`` column. Duplicate edges and self-loops are allowed.
"""
