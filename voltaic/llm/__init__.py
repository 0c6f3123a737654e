"""Preparing text corpora for language-model training.

One module per operator; `voltaic.llm.jobs` has the `(spark, root)` entry points.
Nothing else in voltaic imports this package.
"""
