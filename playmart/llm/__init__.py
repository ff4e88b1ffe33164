"""Text preprocessing for language model training: ingestion, filtering, deduplication, mixing and packing.

Document operators take a DataFrame with `doc_id` and `text`, read only the columns they explicitly name, and
treat null text as an empty string.
"""
