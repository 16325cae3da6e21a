"""Fitted models of inverter yield, equipment health and curtailment."""
