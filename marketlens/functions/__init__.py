"""Shared column expressions and SQL text helpers."""
