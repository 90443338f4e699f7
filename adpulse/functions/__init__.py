"""Column expressions: payload decoding, text, URL, device and address rules."""
