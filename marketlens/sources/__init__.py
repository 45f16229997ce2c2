"""Readers and writers: input tables, raw price files, job outputs and updatable tables."""
