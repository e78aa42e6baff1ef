"""Column expressions: stripping, case rules, strict JSON, payload decoding."""
