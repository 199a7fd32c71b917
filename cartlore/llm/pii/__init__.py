"""PII detection and redaction using only Spark SQL expressions.

``patterns`` defines definite and candidate PII, ``spans`` locates matches in text, ``boosting``
trains the trees that classify ambiguous spans, and ``model`` combines these steps.
``starter`` provides annotated training sentences for teams without their own labelled data.
"""
