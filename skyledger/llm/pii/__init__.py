"""Detect and redact personally identifiable information (PII) using only built-in SQL functions.

Strict patterns produce the base spans. Loose patterns generate additional candidates, which may
overlap and include many false positives. Boosted trees score each candidate on its format and
context, and a calibrated threshold per PII kind selects those to redact. The whole pipeline is a
single column expression, so it needs no shuffle.
"""
