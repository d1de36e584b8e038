"""Operators for preparing language-model training data: de-duplication, scoring, packing and archives."""
