"""Operators that prepare training data for language models: scoring, filtering, near-duplicate
search, decontamination, mixing, token counts and token files over a `documents` table
(doc_id, text, lang, source, n_chars), and preference formatting over conversations.

A word is a run of characters other than ASCII white space, everywhere in this subpackage."""
