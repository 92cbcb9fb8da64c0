"""Column expressions. Malformed input returns null instead of raising an error, regardless of ANSI mode."""
