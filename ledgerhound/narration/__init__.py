"""Bulk lookups, LLM prompts (briefs) built from the results, and narrative generation through a text service."""
