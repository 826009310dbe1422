"""Readers and writers: ';' exports, processed files, versioned tables, JDBC and generated data."""
