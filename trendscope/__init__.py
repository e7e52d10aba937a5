"""Quarterly popularity scores for programming languages and front-end technologies.

The package reads code-hosting activity events, per-repository language sizes and
tagged Q&A posts, attributes each record to a language or technology, turns the
counts into per-quarter shares and blends them into one weighted score.

Layout:

- ``functions``: column expressions (period keys, tag parsing, language JSON, text rendering).
- ``sources``: readers that turn raw lines into typed rows and set invalid records aside.
- ``operators``: DataFrame-to-DataFrame steps (joins, counts, shares, reports).
- ``sinks``: text and document-store writers.
- ``plans``: whole jobs over a folder of input tables.
- ``streaming``: the same work as continuous Structured Streaming queries.
"""

__version__ = "0.1.0"
