"""Readers and writers: delivered text lines, dumps, graph state, image stacks."""
