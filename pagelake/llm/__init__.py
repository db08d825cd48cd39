"""Operations on text corpora for language-model training data.

Each module holds one operator as functions from DataFrame to DataFrame, and
``reports`` applies them to the stored ``documents``, ``pages`` and
``embeddings`` tables. Nothing outside this subpackage imports it.
"""
