"""Sources and sinks: uploaded exports, named datasets, the stored event table,
relational databases and report export."""
