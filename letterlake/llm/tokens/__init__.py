"""Byte-level BPE: encoding, decoding and counting tokens."""
