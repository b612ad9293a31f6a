"""Structured Streaming jobs that incrementally update tables as order and stock data arrives."""
