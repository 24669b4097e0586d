"""Jobs that incrementally update tables as new log data arrives."""
