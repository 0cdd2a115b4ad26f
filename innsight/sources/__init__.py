"""Readers and writers: declared schemas, dimension loading, staged tables and the model store."""
