"""Readers of header files and raw data lines, and the decoder that turns lines into examples."""
