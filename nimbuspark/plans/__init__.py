"""Warehouse jobs: staging, dimensions, facts, loads and analyses."""
