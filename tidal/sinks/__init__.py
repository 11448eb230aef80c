"""Writers to files, topics, key-value stores, search indexes and databases."""
