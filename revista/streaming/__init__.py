"""Continuous jobs with Structured Streaming: delivered files, texts to score
and recommendation requests, each resumable from its checkpoint."""
