"""Operators for preparing language-model training data: scoring, language
identification, near-duplicate removal, extraction, mixing and tokenizing."""
