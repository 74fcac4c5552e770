"""Readers of the raw inputs: topic tables and campaign CSV exports."""
