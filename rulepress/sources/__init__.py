"""Sources and sinks: archived downloads, landing folders, field tables and JSON documents."""
