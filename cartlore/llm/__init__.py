"""Text corpus preprocessing for language model training.

Operators read ``doc_id`` and ``text`` unless documented otherwise. Null text is treated as empty,
each row is a separate document even if its id is null or duplicated, and empty input produces
empty output. Other columns never affect the result; when an operator passes them through, its
output columns overwrite any with the same name.
"""
