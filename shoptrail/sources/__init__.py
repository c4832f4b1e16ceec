"""Readers and writers for collections, dumps, topics, databases and files."""
