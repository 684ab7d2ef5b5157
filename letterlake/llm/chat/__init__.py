"""Turning chat logs with tool calls into canonical JSON transcripts, with built-in functions only."""
