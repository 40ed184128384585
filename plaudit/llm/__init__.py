"""Turn a raw text corpus into training data for a language model.

The operators take a DataFrame of documents with ``doc_id`` and ``text``, and handle edge cases consistently:
null text is treated as empty, null or duplicate ids are passed through, extra columns never cause
name conflicts, and empty input produces an empty result.
"""
