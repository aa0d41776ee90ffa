"""PII detection and redaction using only column expressions.

:mod:`.rules` detects PII with strict patterns and checksums. :mod:`.labelers` generates candidates
with looser patterns and applies weak labeling functions to them. :mod:`.model` learns from their
votes, without labeled examples, which candidates to add. A *span* is ``struct<kind, start, end>``,
with offsets in code points and an exclusive end.
"""
