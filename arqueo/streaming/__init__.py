"""Structured Streaming jobs. Each checkpoints to its warehouse and can be stopped and resumed at any point."""
