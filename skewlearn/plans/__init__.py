"""End-to-end jobs composed from sources and operators, one function per named job."""
