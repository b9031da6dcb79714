"""Preparing text corpora for language-model training.

Each module holds one operator: host reputation filters, byte-level BPE,
toxicity classifier chains, source mixing, near-duplicate detection, recurring
line templates, contextual personal-data extraction, token attribution,
risk-controlled quality rules and exact top-k search.  ``queries`` applies
them to the tables of a corpus folder.
"""
