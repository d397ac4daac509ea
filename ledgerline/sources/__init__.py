"""Declared schemas, readers, loaders and writers for the banking tables."""
