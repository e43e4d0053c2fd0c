"""Readers and writers for zip archives, landing directories, text reports and partitioned tables."""
