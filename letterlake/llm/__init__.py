"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation, packing and archiving.

Operators that annotate rows return their input with extra columns. An added column replaces any input column of
the same name; all other input columns pass through unchanged, regardless of name. Null text is treated as an
empty string, and an empty input produces an empty result.
"""
