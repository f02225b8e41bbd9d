"""Test data builders, comparison helpers and a row-by-row reference model."""
