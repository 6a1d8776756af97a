"""Readers, validators and table writers: the edges of every job."""
