"""Preparing text, page and embedding tables as training data for language models.

One module per operator (DataFrame in, DataFrame out), the jobs that run them over
the raw tables in ``jobs``, and the helpers they share in ``groups`` and ``words``.
"""
