"""Writers: the partitioned archive, one named file per station-day, and the manifest."""
