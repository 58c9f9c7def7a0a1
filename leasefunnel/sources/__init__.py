"""Sources and sinks: the source snapshot, CSV and JDBC connectors, mart publishing."""
