"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a documents table (``doc_id``, ``text`` and
any further columns); ``queries`` applies them to a folder of landed tables.
Nothing else in the library imports this subpackage.
"""
