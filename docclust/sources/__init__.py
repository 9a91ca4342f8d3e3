"""Readers and writers: XML dumps, dump lines, seed files, run files and cluster outputs."""
