"""Column expressions: UTC calendar arithmetic, strict decoding of text and JSON, tokens and paths."""
