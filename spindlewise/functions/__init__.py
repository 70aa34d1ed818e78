"""Column expressions: payload decoding, durations, text and geometry helpers."""
