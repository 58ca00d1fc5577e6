"""Sources and sinks: named tables, landing-folder scans and layer tables."""
