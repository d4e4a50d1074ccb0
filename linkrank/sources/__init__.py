"""Sources and sinks: edge-list files, input tables, rank reports and stored job output."""
