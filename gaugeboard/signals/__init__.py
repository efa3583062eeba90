"""Machine vibration processing: log parsing, feature extraction and tool wear models."""
