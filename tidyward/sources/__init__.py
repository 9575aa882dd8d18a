"""Readers and writers for raw exports, delivered files, stored datasets and scratch tables."""
