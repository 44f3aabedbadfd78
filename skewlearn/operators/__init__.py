"""Operators on decoded example tables: statistics, discretization, selection, sampling, models, metrics."""
