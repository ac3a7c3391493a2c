"""Detect and redact personally identifiable information (PII).

:mod:`patterns` detects entity types with a strict format. A conditional random field over word
shapes (:mod:`shapes`, :mod:`crf`) detects context-dependent types, such as secrets and names.
:mod:`detection` trains and applies the model, and :mod:`examples` builds initial labelled data.
"""
