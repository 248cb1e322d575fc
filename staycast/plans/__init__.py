"""Resumable multi-stage pipelines whose stages exchange data through persisted tables."""
