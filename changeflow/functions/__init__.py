"""Column helpers: time parsing, wire text, keys, documents and the compatible string hash."""
