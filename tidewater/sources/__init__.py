"""Sources: declared-schema table scans, text and CSV files, topics and stream replays."""
