"""Readers and writers of the stored tables, exports and day-partitioned stores."""
