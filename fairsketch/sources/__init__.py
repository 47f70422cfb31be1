"""Readers that turn stored tables, point files and item lines into typed rows."""
