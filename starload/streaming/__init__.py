"""Structured Streaming loads: CSV staging, order de-duplication and the sales fact.

Each query keeps its progress in a checkpoint folder under the shared
folder, so a stopped query restarted with the same checkpoint neither loses
nor repeats input.
"""
