"""Preparing text corpora for language-model training.

Each module holds one operator over documents, pages or labelled texts:
sharding, web archives, exact and near duplicate removal, quality and
toxicity models, benchmark decontamination and sequence packing. The module
``queries`` applies each of them to a folder of tables.
"""
