"""Column-expression helpers shared by sources and operators (text, hashing, information theory)."""
