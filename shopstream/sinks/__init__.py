"""Writers: topic-like folders, partitioned tables and day-bucketed text."""
