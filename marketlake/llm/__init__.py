"""Operators that prepare text for language-model training.

Nothing outside this package imports it. Each module holds one operator
with its general interface, and a thin function of ``(spark, sf_dir)`` that
applies it to a folder's ``documents``, ``pages`` or ``benchmark`` table.
"""
