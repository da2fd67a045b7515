"""Operators that prepare text for training language models: near-duplicate
and passage removal, quality scoring, decontamination, tokenising, chat
formatting, licence detection and vector search.

Each module holds one operator with its general interface and a thin query
that applies it to a folder of tables.
"""
