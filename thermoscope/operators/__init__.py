"""Indicators as lazy DataFrame functions, keyed by entity."""
