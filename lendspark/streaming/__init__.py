"""Structured Streaming jobs for installment records and scoring requests."""
