"""Restartable Structured Streaming forms of the application's stages."""
