"""Column expressions: payload decoding and calendar parts."""
