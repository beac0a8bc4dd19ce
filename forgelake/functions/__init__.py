"""Column expressions: JSON parsing and type checks, UTC calendar arithmetic, keyword matching, HMAC, coercion."""
