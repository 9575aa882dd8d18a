"""Structured Streaming jobs for visit messages, exams and file ingestion."""
