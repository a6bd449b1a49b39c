"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, null text is treated as empty, IDs may be null or duplicated, and empty input
produces empty output. Other columns may have any name: an operator that adds columns overwrites
existing columns of the same name and passes the rest through unchanged.

Texts are never truncated. Tasks process chunks of bounded size, and an oversized text gets its own
chunk, for which a Python worker needs up to about 50 times the text's size in memory.
"""
